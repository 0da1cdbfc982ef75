"""Null-safe joins and filters that treat null as a regular key value, as ``groupBy`` does."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_isin(column: Column, values: Collection) -> Column:
    """Like ``isin``, except that None matches null."""
    matches_non_null = column.isin([value for value in values if value is not None])
    return matches_non_null | column.isNull() if None in values else matches_non_null


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``left.join(right, keys, how)``, except that null matches null.

    Unless one side is broadcast, both are shuffled directly before the join, even if already
    grouped by ``keys``. Adaptive query execution needs this plan shape to split a skewed key.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), join_conditions, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: F.coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())
