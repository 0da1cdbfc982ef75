"""Tables maintained by incremental batch loads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.functions.epochs import tumbling_window_start
from deskwatch.messages import ACCOUNT_KEY, SOURCE_POSITION, TRADE
from deskwatch.operators.events import ACCOUNT_DAY_KEY
from deskwatch.operators.flat import EVENT_DATE, with_event_date, with_timestamps
from deskwatch.operators.views import CASH_1M
from deskwatch.session import cached, run_concurrently
from deskwatch.sources.archive import record_schema
from deskwatch.sources.table import Table

_CASH_TOTALS_SCHEMA = (
    "time timestamp, instance string, market_type string, event_date date, snapshots bigint, "
    "cash_sum double, cash_count bigint, total_value_sum double, total_value_count bigint"
)
_TRADE_KEY = (*ACCOUNT_DAY_KEY, "trade_id")


class IncrementalCashView:
    """Mean cash and account value per minute and account, stored as additive sums and counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table.create(
            spark, path, _CASH_TOTALS_SCHEMA, CASH_1M.keys, EVENT_DATE
        )
        self._amounts = [metric.column for metric in CASH_1M.metrics]

    def load(self, snapshots_df: DataFrame, load_id: str) -> None:
        """Add decoded snapshots to their window totals, unless ``load_id`` has already been applied."""
        totals_df = (
            with_timestamps(snapshots_df)
            .groupBy(tumbling_window_start("event_time", CASH_1M.width), *ACCOUNT_KEY)
            .agg(
                F.count("*").alias("snapshots"),
                *(F.sum(amount).alias(f"{amount}_sum") for amount in self._amounts),
                *(F.count(amount).alias(f"{amount}_count") for amount in self._amounts),
            )
        )
        self.table.accumulate(with_event_date(totals_df, "time"), load_id)

    def read(self) -> DataFrame:
        means = (
            F.try_divide(f"{amount}_sum", f"{amount}_count").alias(amount)
            for amount in self._amounts
        )
        return self.table.read().select(*CASH_1M.keys, "snapshots", *means)


class TradeLedger:
    """One current row per trade, holding the latest version by log time.

    All versions are retained, and a trade's row is recomputed from them whenever a new one arrives.
    Loads are therefore order-independent and idempotent: a failed load can be retried, and a repeat writes nothing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        trade_schema = record_schema(TRADE)
        current_schema = (
            TRADE.schema.add(trade_schema["src_partition"])
            .add(trade_schema["src_offset"])
            .add("versions", "long")
        )
        self.current = Table.create(
            spark, f"{folder}/current", current_schema, _TRADE_KEY, "ds"
        )
        self.versions = Table.create(
            spark, f"{folder}/versions", trade_schema, partition_by="ds"
        )
        self.unidentified = Table.create(
            spark, f"{folder}/unidentified", trade_schema, SOURCE_POSITION
        )

    def load(self, trades_df: DataFrame) -> None:
        """Merge decoded trades, routing those with an incomplete trade key to ``unidentified``."""
        has_key = F.least(*(F.col(column).isNotNull() for column in _TRADE_KEY)) & (
            F.col("trade_id") != ""
        )
        upsert_unidentified = partial(
            self.unidentified.upsert, trades_df.where(~has_key).distinct()
        )
        run_concurrently(
            trades_df.sparkSession,
            [partial(self._merge, trades_df.where(has_key)), upsert_unidentified],
        )

    def _merge(self, trades_df: DataFrame) -> None:
        existing_df = self.versions.lookup(trades_df.select(*_TRADE_KEY))
        combined_df = existing_df.withColumn("new", F.lit(False)).union(
            trades_df.select(*existing_df.columns, F.lit(True))
        )
        non_key_struct = F.struct(
            *(column for column in existing_df.columns if column not in _TRADE_KEY)
        )
        with cached(
            combined_df.groupBy(existing_df.columns).agg(F.bool_and("new").alias("new"))
        ) as versions_df:
            latest_df = versions_df.groupBy(*_TRADE_KEY).agg(
                F.max_by(non_key_struct, F.struct("log_time", *SOURCE_POSITION)).alias(
                    "newest"
                ),
                F.count("*").alias("versions"),
                F.bool_or("new").alias("changed"),
            )
            self.current.upsert(
                latest_df.where("changed").select(*_TRADE_KEY, "newest.*", "versions")
            )
            self.versions.append(versions_df.where("new"))
