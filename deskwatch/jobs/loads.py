"""Split a large input into incremental loads, in arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPLIT_QUANTILE_ACCURACY = 100


def split_into_loads(
    df: DataFrame, arrival_col: Column, num_loads: int
) -> dict[str, DataFrame]:
    """Split ``df`` into ``num_loads`` named loads of similar size, by ranges of the non-null numeric ``arrival_col``.

    Every row belongs to exactly one load. Each name includes the range bounds, so it identifies the load's contents.
    """
    probabilities = [i / num_loads for i in range(1, num_loads)]
    boundaries = df.agg(
        F.percentile_approx(arrival_col, probabilities, _SPLIT_QUANTILE_ACCURACY)
    ).first()[0] or [0] * len(probabilities)
    loads = {}
    for i, (lower, upper) in enumerate(zip([None, *boundaries], [*boundaries, None])):
        load_df = df if lower is None else df.where(arrival_col > lower)
        loads[f"{i}:{lower}..{upper}"] = (
            load_df if upper is None else load_df.where(arrival_col <= upper)
        )
    return loads
