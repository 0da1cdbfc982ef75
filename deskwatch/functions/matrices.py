"""Lookups in a report's labelled matrix, where ``columns`` names the cells in each row's ``data``.

Every report has its own column order, so names are resolved per report, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskwatch.functions.expressions import let


def column_index(name: str) -> Column:
    """Return the zero-based index of the first column with exactly this name, or -1 if there is none."""
    return F.array_position("columns", name).cast("int") - 1


def cells_by_name(name: str) -> Column:
    """Return each matrix row's cell in column ``name``; null where the column or cell is missing."""
    rows = F.coalesce("rows", F.array())
    return let(
        column_index(name),
        lambda index: F.transform(rows, lambda row: F.get(row["data"], index)),
    )


def _first_row_per_code() -> Column:
    """Return the first matrix row for each non-null code. Most reports have no duplicate or null codes."""
    codes = F.col("rows.code")
    indexed_codes = F.transform(
        codes, lambda code, i: F.struct(code.alias("code"), i.alias("place"))
    )

    def deduplicate(sorted_codes: Column) -> Column:
        # Null codes sort first, so they match the null (or missing) previous code and are filtered out.
        unique_codes = F.filter(
            sorted_codes,
            lambda entry, i: ~entry["code"].eqNullSafe(
                F.get(sorted_codes, i - 1)["code"]
            ),
        )
        return F.transform(unique_codes, lambda entry: F.get("rows", entry["place"]))

    all_unique_non_null = F.size(F.array_except(codes, F.array(F.lit(None)))) == F.size(
        codes
    )
    return F.coalesce(
        F.when(all_unique_non_null, F.col("rows")),
        let(F.sort_array(indexed_codes), deduplicate),
        F.array(),
    )


def cells_by_code(*names: str) -> Column:
    """Return an array of structs with ``code`` and the ``names`` cells, from the first row per non-null code."""

    def project_row(row: Column, indexes: Column) -> Column:
        cells = (
            F.get(row["data"], indexes[i]).alias(name) for i, name in enumerate(names)
        )
        return F.struct(row["code"].alias("code"), *cells)

    return let(
        F.array(*map(column_index, names)),
        lambda indexes: F.transform(
            _first_row_per_code(), lambda row: project_row(row, indexes)
        ),
    )
