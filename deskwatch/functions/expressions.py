"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it repeatedly."""
    return F.transform(F.array(value), body)[0]


def is_first_in_batch(key: Column | str, value: Column | str) -> Column:
    """Return whether this row is the first occurrence of its key and value in the Arrow batch.

    This provides the map-side deduplication that streaming ``dropDuplicates`` lacks.
    """

    def flag_first_occurrences(keys: pa.Array, values: pa.Array) -> pa.Array:
        key_ids, value_ids = (
            column.dictionary_encode(null_encoding="encode").indices.to_numpy()
            for column in (keys, values)
        )
        is_first = np.zeros(len(values), bool)
        is_first[
            np.unique(key_ids.astype(np.int64) << 32 | value_ids, return_index=True)[1]
        ] = True
        return pa.array(is_first)

    return F.arrow_udf(flag_first_occurrences, "boolean").asNondeterministic()(
        key, value
    )
