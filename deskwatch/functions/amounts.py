"""Predicates and aggregates for amounts, which producers may send as null, NaN or infinite."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The relative rank error of quantile estimates is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _to_column(amount: Column | str) -> Column:
    return F.col(amount) if isinstance(amount, str) else amount


def is_finite(amount: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null input."""
    return F.abs(amount) < math.inf


def is_positive(amount: Column | str) -> Column:
    """Return whether the amount is finite and greater than zero."""
    return (_to_column(amount) > 0) & is_finite(amount)


def finite_or_null(amount: Column | str) -> Column:
    """Return the amount if it is finite, otherwise null."""
    return F.when(is_finite(amount), _to_column(amount))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0.0))


def approx_quantiles(amount: Column | str, **probabilities: float) -> list[Column]:
    """Return named approximate quantile aggregates from one mergeable sketch. Each is an observed value."""
    estimates = F.percentile_approx(
        amount, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return [estimates[i].alias(name) for i, name in enumerate(probabilities)]
