"""Anomaly scoring of snapshots against each account's baseline levels and changes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from deskwatch.functions.amounts import is_finite
from deskwatch.functions.epochs import MINUTE
from deskwatch.messages import ACCOUNT_KEY, SOURCE_POSITION
from deskwatch.operators.events import (
    ACCOUNT_DAY_KEY,
    EVENT_ORDER,
    second_to_timestamp,
    deduplicate_by_offset,
    with_valid_event_second,
)
from deskwatch.operators.joins import null_safe_join
from deskwatch.operators.timeline import Timeline
from deskwatch.workspace import stage

AMOUNT_COLUMNS = ("total_value", "cash", "daily_pnl", "margin")
# Scores are absolute robust z-scores; invalid snapshots get the maximum.
MAX_SCORE = 1000.0

# Minimum standard deviation per signal, so that a constant history doesn't make every
# change an anomaly. All but the first are fractions of the account's total value.
_SIGNALS = {
    "total_value_level": 0.05,
    "cash_level": 0.1,
    "daily_pnl_level": 0.01,
    "margin_level": 0.1,
    "total_value_move": 0.002,
    "cash_move": 0.05,
    "daily_pnl_move": 0.002,
    "margin_move": 0.05,
}
_PERCENTILES = [0.05, 0.5, 0.95]
# Taken across accounts, one for each of _PERCENTILES, so a market's baseline covers most of its accounts.
_PEER_PERCENTILES = [0.25, 0.5, 0.75]
# The 5th and 95th percentile of a normal distribution are this many standard deviations apart.
_PERCENTILE_SPAN = 3.29
_PERCENTILE_ACCURACY = 200


def _invalid_reason() -> Column:
    """Return the reason a snapshot fails account-independent validation, or null if it is valid."""
    return (
        F.when(
            ~F.least(*(is_finite(name).eqNullSafe(True) for name in AMOUNT_COLUMNS)),
            "not_finite",
        )
        .when(F.least(*(F.col(name) == 0 for name in AMOUNT_COLUMNS)), "all_zero")
        .when(F.col("total_value") <= 0, "no_value")
    )


def _min_recent_change(name: str, window: WindowSpec) -> Column:
    """Return the smaller of the changes from the previous two snapshots.

    This avoids flagging the snapshot that follows an outlier. For gaps longer than a minute,
    changes are expected to grow with the square root of time.
    """

    def scaled_change(offset: int) -> Column:
        minutes = F.greatest(
            (F.col("second") - F.lag("second", offset).over(window)) / MINUTE,
            F.lit(1.0),
        )
        return (
            (F.col(name) - F.lag(name, offset).over(window))
            / F.col("total_value")
            / F.sqrt(minutes)
        )

    return F.when(
        F.abs(scaled_change(1)) <= F.abs(scaled_change(2)), scaled_change(1)
    ).otherwise(scaled_change(2))


def _with_signals(snapshots: DataFrame) -> DataFrame:
    valid_df = snapshots.where(_invalid_reason().isNull())
    moves = {
        f"{name}_move": partial(_min_recent_change, name) for name in AMOUNT_COLUMNS
    }
    levels = {
        f"{name}_level": F.col(name) / F.col("total_value") for name in AMOUNT_COLUMNS
    }
    moves_df = Timeline(valid_df, ACCOUNT_DAY_KEY, EVENT_ORDER).slide(
        deduplicate_by_offset(valid_df, *ACCOUNT_DAY_KEY, "second", *AMOUNT_COLUMNS),
        2,
        **moves,
    )
    return moves_df.withColumns(levels | {"total_value_level": F.log("total_value")})


@dataclass(frozen=True)
class Baselines:
    """The 5th, 50th and 95th percentile of every signal, per account and per market."""

    accounts: DataFrame
    markets: DataFrame

    @classmethod
    def learn(cls, history: DataFrame, min_snapshots: int = 20) -> Baselines:
        """Fit percentile baselines, which are robust to outliers. Accounts below ``min_snapshots`` get none."""
        percentiles = (
            F.percentile_approx(name, _PERCENTILES, _PERCENTILE_ACCURACY).alias(name)
            for name in _SIGNALS
        )
        baselines_df = (
            _with_signals(with_valid_event_second(history))
            .groupBy(*ACCOUNT_KEY)
            .agg(F.count("*").alias("seen"), *percentiles)
        )
        baselines_df = stage(
            baselines_df.where(F.col("seen") >= min_snapshots), "baselines"
        )

        def market_baseline(name: str) -> Column:
            peer_percentiles = enumerate(_PEER_PERCENTILES)
            return F.array(
                *(
                    F.percentile_approx(F.col(name)[i], percentile)
                    for i, percentile in peer_percentiles
                )
            ).alias(name)

        return cls(
            baselines_df.select(*ACCOUNT_KEY, F.struct(*_SIGNALS).alias("own")),
            baselines_df.groupBy("market_type").agg(
                F.struct(*map(market_baseline, _SIGNALS)).alias("peers")
            ),
        )

    def score(self, snapshots: DataFrame, threshold: float = 8.0) -> DataFrame:
        """Return one scored row per decoded snapshot with a valid event time.

        ``score`` is the highest z-score among the signals and ``reason`` names that signal or the
        validation failure. ``baseline`` indicates which baseline was used: 'account', 'market' or 'none'.
        """
        input_df = stage(
            with_valid_event_second(snapshots).select(
                *ACCOUNT_DAY_KEY, *EVENT_ORDER, *AMOUNT_COLUMNS
            ),
            "incoming",
        )
        invalid_df = (
            input_df.withColumn("glitch", _invalid_reason())
            .dropna(subset="glitch")
            .distinct()
        )
        signals_df = _with_signals(input_df).unionByName(
            invalid_df, allowMissingColumns=True
        )
        joined_df = null_safe_join(
            null_safe_join(signals_df, self.accounts, ACCOUNT_KEY, "left"),
            self.markets,
            ["market_type"],
            "left",
        )

        def score_signal(name: str) -> Column:
            percentiles = F.coalesce(f"own.{name}", f"peers.{name}")
            stddev = F.greatest(
                (percentiles[2] - percentiles[0]) / _PERCENTILE_SPAN,
                F.lit(_SIGNALS[name]),
            )
            return F.struct(
                (F.abs(F.col(name) - percentiles[1]) / stddev).alias("score"),
                F.lit(name).alias("reason"),
            )

        is_invalid = F.col("glitch").isNotNull()
        top_signal = F.col("worst")
        score = F.when(is_invalid, MAX_SCORE).otherwise(
            F.least(F.zeroifnull(top_signal["score"]), F.lit(MAX_SCORE))
        )
        baseline = F.when(F.col("own").isNotNull(), "account").when(
            F.col("peers").isNotNull(), "market"
        )
        return joined_df.withColumn(
            "worst", F.greatest(*map(score_signal, _SIGNALS))
        ).select(
            *SOURCE_POSITION,
            *ACCOUNT_KEY,
            second_to_timestamp("second"),
            score.alias("score"),
            (score >= threshold).alias("is_anomaly"),
            F.coalesce(
                "glitch", F.when(top_signal["score"].isNotNull(), top_signal["reason"])
            ).alias("reason"),
            baseline.otherwise("none").alias("baseline"),
        )
