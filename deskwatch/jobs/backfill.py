"""Batch jobs that backfill tables from historical data. A rerun overwrites the previous output."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.functions.row_json import row_from_json
from deskwatch.messages import SOURCE_POSITION
from deskwatch.operators import moving_average
from deskwatch.operators.events import ACCOUNT_DAY_KEY
from deskwatch.operators.flat import (
    EVENT_DATE,
    FLAT_TABLES,
    SNAPSHOTS,
    position_columns,
    explode_position_rows,
    with_event_date,
)
from deskwatch.operators.joins import null_safe_isin
from deskwatch.operators.statements import build_account_statements
from deskwatch.operators.views import VIEWS
from deskwatch.session import cached, run_concurrently
from deskwatch.sources.archive import Archive
from deskwatch.sources.table import StorageConflictError, Table
from deskwatch.workspace import HadoopFileSystem


def rebuild_views(
    spark: SparkSession, source_dir: str, output_dir: str
) -> dict[str, Table]:
    """Write the flat tables and all metric views to ``output_dir`` from the history in ``source_dir``.

    Raises ``StorageConflictError`` before writing anything if a streaming job owns tables in ``output_dir``.
    """
    record_dfs = {
        flat_table: Archive(spark, source_dir).records(flat_table.message)
        for flat_table in FLAT_TABLES
    }
    fs = HadoopFileSystem(spark, output_dir)
    if any(
        fs.exists(f"{output_dir}/{name}/_checkpoint") for name in fs.names(output_dir)
    ):
        raise StorageConflictError(
            f"{output_dir} belongs to a monitor, which takes its history when it first starts"
        )

    def save_all(dfs: dict[str, DataFrame], timestamp_col: str) -> dict[str, Table]:
        save_tasks = (
            partial(
                Table.save,
                with_event_date(df, timestamp_col),
                f"{output_dir}/{name}",
                partition_by=EVENT_DATE,
            )
            for name, df in dfs.items()
        )
        return dict(zip(dfs, run_concurrently(spark, save_tasks)))

    tables = save_all(
        {
            flat_table.name: flat_table.flatten(df)
            for flat_table, df in record_dfs.items()
        },
        "event_time",
    )
    flat_dfs = {name: table.read() for name, table in tables.items()}
    snapshots_df = flat_dfs[SNAPSHOTS.name].withColumn(
        "event_time", F.unix_millis("event_time")
    )
    view_dfs = {moving_average.VIEW_NAME: moving_average.moving_average(snapshots_df)}
    view_dfs |= {view.name: view.over(flat_dfs[view.table.name]) for view in VIEWS}
    return tables | save_all(view_dfs, "time")


@dataclass(frozen=True)
class MigrationResult:
    positions: Table
    unreadable: Table


def migrate_json_reports(
    json_reports_df: DataFrame, output_dir: str
) -> MigrationResult:
    """Flatten reports with JSON rows into positions, quarantining rows that fail to parse."""
    exploded_df = explode_position_rows(
        json_reports_df.dropDuplicates(list(SOURCE_POSITION))
    )
    parsed_df = exploded_df.withColumns(
        {"text": F.col("row"), "row": row_from_json("row")}
    )
    parse_failed = F.col("row").isNull()
    flagged_df = parsed_df.select(
        *position_columns(parsed_df),
        parse_failed.alias("failed"),
        F.when(parse_failed, F.col("text")).alias("text"),
    )
    with cached(flagged_df):
        positions_df = with_event_date(
            flagged_df.where(~F.col("failed")).drop("failed", "text")
        )
        return MigrationResult(
            Table.save(
                positions_df, f"{output_dir}/positions", partition_by=EVENT_DATE
            ),
            Table.save(
                flagged_df.where("failed").select(*SOURCE_POSITION, "row_pos", "text"),
                f"{output_dir}/unreadable",
            ),
        )


def write_statements(
    archive: Archive, output_dir: str, days: Sequence[int | None] | None = None
) -> Table:
    """Write account statements partitioned by trading day. If ``days`` (raw ``ds``) is given, recompute only those."""
    input_dfs = [archive.snapshots(), archive.trades(), archive.reports()]
    if days is None:
        return Table.save(
            build_account_statements(*input_dfs), output_dir, ACCOUNT_DAY_KEY, "ds"
        )
    statements_df = build_account_statements(
        *(df.where(null_safe_isin(F.col("ds"), days)) for df in input_dfs)
    )
    table = Table.create(
        archive.spark, output_dir, statements_df.schema, ACCOUNT_DAY_KEY, "ds"
    )
    days_df = archive.spark.createDataFrame([(day,) for day in days], "ds bigint")
    table.upsert(statements_df, replacing=table.lookup(days_df))
    return table
