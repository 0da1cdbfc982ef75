"""JSON serialization of matrix rows, such as ``{"code":"c","data":[1.0]}``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskwatch.functions.expressions import let
from deskwatch.messages import MATRIX_ROW

_CORRUPT_RECORD_COLUMN = "_unreadable"


def row_to_json(row: Column | str) -> Column:
    """Serialize a matrix row to JSON. Null fields are omitted; NaN and infinities become strings."""
    return F.to_json(row, {"ignoreNullFields": "true"})


def row_from_json(text: Column | str) -> Column:
    """Parse a matrix row from JSON; null unless the text is a valid object. Missing ``data`` defaults to []."""
    parsed = F.from_json(
        text,
        MATRIX_ROW.schema.add(_CORRUPT_RECORD_COLUMN, "string"),
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )

    def null_if_corrupt(row: Column) -> Column:
        return F.when(
            row.isNotNull() & row[_CORRUPT_RECORD_COLUMN].isNull(),
            F.struct(
                row["code"].alias("code"),
                F.coalesce(row["data"], F.array()).alias("data"),
            ),
        )

    return let(parsed, null_if_corrupt)
