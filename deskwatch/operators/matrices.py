"""Reshape a report's labelled matrix into column names, individual cells or JSON rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.row_json import row_from_json, row_to_json
from deskwatch.messages import HEADER_COLUMNS, SOURCE_POSITION, POSITION_METRICS
from deskwatch.operators.events import deduplicate_by_offset
from deskwatch.operators.flat import explode_matrix_rows, with_timestamps


def unnest_columns(reports: DataFrame) -> DataFrame:
    """Return one row per column name in each report, with the report's header."""
    column_names = F.posexplode("columns").alias("column_pos", "column_name")
    return with_timestamps(reports).select(
        *SOURCE_POSITION, *HEADER_COLUMNS, column_names
    )


def unpivot_cells(reports: DataFrame) -> DataFrame:
    """Return one row per cell. Cells beyond the last named column have a null ``column_name``."""
    cells = explode_matrix_rows(reports).select(
        "*", "row.code", F.posexplode("row.data").alias("column_pos", "cell")
    )
    column_name = F.get("columns", "column_pos").alias("column_name")
    return cells.select(
        *SOURCE_POSITION,
        "instance",
        "row_pos",
        "code",
        "column_pos",
        column_name,
        "cell",
    )


def rows_to_json(reports: DataFrame) -> DataFrame:
    """Return one row per matrix row, serialized as a JSON string."""
    return explode_matrix_rows(reports).select(
        *SOURCE_POSITION, "row_pos", row_to_json("row").alias("row_json")
    )


def rows_from_json(json_reports: DataFrame) -> DataFrame:
    """Parse each JSON string into a row with its code, its cells and a ``parsed`` success flag."""
    parsed_df = explode_matrix_rows(json_reports).withColumn(
        "row", row_from_json("row")
    )
    return parsed_df.select(
        *SOURCE_POSITION, "row_pos", F.col("row").isNotNull().alias("parsed"), "row.*"
    )


def layout_audit(reports: DataFrame) -> DataFrame:
    """Count the reports and the rows of mismatched length for each instance and column layout."""
    column_names = F.array_compact("columns")
    num_columns = F.size("columns")
    row_widths = F.transform(
        F.coalesce("rows", F.array()),
        lambda row: F.coalesce(F.array_size(row["data"]), F.lit(0)),
    )
    counts = {
        "incomplete": (
            F.size(F.array_except(F.lit(list(POSITION_METRICS)), "columns")) > 0
        ).cast("int"),
        "ambiguous": (
            F.size(F.array_distinct(column_names)) < F.size(column_names)
        ).cast("int"),
        "matrix_rows": F.size("widths"),
        "short_rows": F.size(F.filter("widths", lambda width: width < num_columns)),
        "long_rows": F.size(F.filter("widths", lambda width: width > num_columns)),
    }
    report_counts = deduplicate_by_offset(
        reports.where(F.col("columns").isNotNull()).withColumn("widths", row_widths),
        "instance",
        F.array_join("columns", ",", "").alias("layout"),
        *(count.alias(name) for name, count in counts.items()),
    )
    return report_counts.groupBy("instance", "layout").agg(
        F.count("*").alias("reports"), *(F.sum(name).alias(name) for name in counts)
    )
