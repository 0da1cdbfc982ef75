"""Test estimates and models against exact results, brute-force search or held-out data."""

import math
import random
from bisect import bisect_left, bisect_right
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskwatch.messages import SNAPSHOT, TRADE
from deskwatch.models import styles
from deskwatch.models.anomalies import Baselines
from deskwatch.models.forecast import forecast_latest_day
from deskwatch.models.risk_factor import principal_factor_loadings
from deskwatch.plans.catalog import PLANS
from deskwatch.plans.duckdb_sql import with_shared_tables
from deskwatch.sources.archive import Archive
from tests.build import records
from tests.compare import assert_same_rows, collect_rows, run_sql


@pytest.fixture(params=["awkward", "sf0.01"])
def data_dir(request, awkward_data, sample_data):
    return (
        awkward_data if request.param == "awkward" else str(sample_data / request.param)
    )


def run_reference_sql(query, data_dir):
    return run_sql(with_shared_tables(query), data_dir)


def assert_quantiles(result, groups, quantiles):
    values_by_key = {
        (key1, key2): sorted(values) for key1, key2, values in collect_rows(groups)
    }
    result = collect_rows(result)
    assert len(result) == len(values_by_key) > 0
    for key1, key2, count, *estimates in result:
        values = values_by_key[key1, key2]
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip(quantiles, estimates):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )


@pytest.mark.parametrize("data_dir", ["awkward", "sf0.1"], indirect=True)
def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    counts_sql = """SELECT ds, market_type, count(*) AS fills, count(DISTINCT (ds, instance, order_ref)) AS orders,
        count(DISTINCT (instance, code)) AS codes FROM trade_records
        WHERE ds || instance || market_type || code IS NOT NULL AND order_ref <> '' GROUP BY market_type, ROLLUP (ds)"""
    expected = {
        row[:2]: row[2:]
        for row in collect_rows(run_reference_sql(counts_sql, data_dir))
    }
    result = {
        row[:2]: row[2:]
        for row in collect_rows(PLANS["approx_distinct_orders"](spark, data_dir))
    }
    assert result.keys() == expected.keys()
    for key, (fills, *estimates) in result.items():
        assert fills == expected[key][0] and estimates == pytest.approx(
            expected[key][1:], rel=0.05, abs=2
        )


@pytest.mark.parametrize(("last_price", "strength"), [(1, 0.0), (math.e, 1.0)])
def test_risk_factor_handles_single_return(spark, last_price, strength):
    trades = [
        {"at": second, "code": "X", "price": price, "volume": 1}
        for second, price in [(0, 1), (60, last_price)]
    ]
    assert_same_rows(
        principal_factor_loadings(records(spark, TRADE, trades)),
        [("X", 1, 1.0, strength)],
    )


@pytest.mark.parametrize(
    "shape",
    [(30, 4), (4, 30), (150, 120)],
    ids=["few_codes", "few_minutes", "many_of_both"],
)
def test_risk_factor_converges_with_small_spectral_gap(spark, shape):
    u, _, vt = np.linalg.svd(
        np.random.default_rng(7).normal(size=shape), full_matrices=False
    )
    returns = u @ np.diag([1, 0.995, *np.linspace(0.3, 0.1, min(shape) - 2)]) @ vt
    prices = np.exp(np.vstack([np.zeros(shape[1]), returns]).cumsum(axis=0))
    rows = [
        {"at": 60 * minute, "code": f"{code:03}", "price": price, "volume": 1}
        for (minute, code), price in np.ndenumerate(prices)
    ]
    result = (
        principal_factor_loadings(records(spark, TRADE, rows)).toArrow().sort_by("code")
    )
    assert np.allclose(result["factor_strength"], 1)
    assert np.allclose(result["loading"], vt[0] * np.sign(vt[0].sum()), atol=1e-6)


def test_risk_factor_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr("deskwatch.models.risk_factor._MOST_PASSES", 1)
    prices = np.ndenumerate(np.random.default_rng(8).uniform(1, 2, (40, 40)))
    rows = [
        {"at": 60 * minute, "code": str(code), "price": price, "volume": 1}
        for (minute, code), price in prices
    ]
    with pytest.raises(RuntimeError, match="did not converge"):
        principal_factor_loadings(records(spark, TRADE, rows))


def within_cluster_sum_of_squares(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def standardise_features(features_pdf):
    log_features = np.log(features_pdf[list(styles.FEATURES)].to_numpy(float))
    return (log_features - log_features.mean(axis=0)) / np.maximum(
        log_features.std(axis=0), 1e-9
    )


def test_style_clustering_matches_brute_force_optimum(spark):
    rng = random.Random(4)
    rows = [
        {
            "instance": f"i{n}",
            "value": 3.0 ** (n % 5),
            "order_ref": str(rng.randrange(n)),
            "code": str(fill % n),
        }
        for n in range(1, 9)
        for fill in range(rng.randint(2, 12))
    ]
    result = styles.cluster_styles(records(spark, TRADE, rows)).toArrow().to_pandas()
    points = standardise_features(result)
    min_wcss = min(
        within_cluster_sum_of_squares(points, np.array([0, *labels]))
        for labels in product(range(4), repeat=7)
    )
    assert within_cluster_sum_of_squares(
        points, result["cluster"].to_numpy()
    ) == pytest.approx(min_wcss)


def test_style_clustering_recovers_four_clusters_at_scale(spark):
    rng = random.Random(5)
    rows = [
        {
            "instance": f"{n % 4}-{n}",
            "value": math.exp(rng.gauss(20 * (n % 4), 1.5)),
            "order_ref": "o",
            "code": code,
        }
        for n in range(12_000)
        for code in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"[
            : (1, 4, 10, 20)[n % 4] + rng.randint(0, 2 * (n % 4))
        ]
    ]
    result = styles.cluster_styles(records(spark, TRADE, rows))
    assert_same_rows(
        result.select(F.left("instance", F.lit(1)), "cluster").distinct(),
        zip("0123", range(4)),
    )


def test_style_features_are_exact_and_clusters_are_deterministic(spark, data_dir):
    features_sql = """SELECT instance, market_type, avg(value) AS a, count(*) / count(DISTINCT (ds, order_ref)) AS b,
        count(DISTINCT code) AS c FROM (SELECT DISTINCT * FROM trade_records)
        WHERE ds || instance || market_type || code || order_ref IS NOT NULL AND isfinite(value) AND value > 0
        GROUP BY ALL"""
    result = PLANS["cluster_trading_styles"](spark, data_dir)
    assert_same_rows(result.drop("cluster"), run_reference_sql(features_sql, data_dir))
    assert_same_rows(
        result, styles.cluster_styles(Archive(spark, data_dir).trades().repartition(5))
    )


def test_identical_accounts_get_same_cluster(spark):
    rows = [
        {"instance": instance, "value": 0.1, "order_ref": "o", "code": "X"}
        for instance in "abc"
    ]
    assert (
        collect_rows(
            styles.cluster_styles(records(spark, TRADE, rows)).select("cluster")
        )
        == [(0,)] * 3
    )


def split_train_test_sums(data_dir):
    query = """-- uses: trades
        SELECT ds, instance, time_bucket(INTERVAL 15 MINUTE, happened) AS time, sum(value) AS actual, ln(actual) AS log
        FROM trades WHERE ds || instance || happened IS NOT NULL AND isfinite(value) AND value > 0 GROUP BY 1, 2, 3"""
    sums = run_reference_sql(query, data_dir).to_pandas()
    return sums[sums["ds"] < sums["ds"].max()], sums[sums["ds"] == sums["ds"].max()]


def test_forecast_excludes_target_day_from_training(spark):
    rows = [
        {"ds": 1, "value": 10},
        {"ds": 2, "value": 1e9},
        {"ds": 2, "value": 5, "instance": "new"},
    ]
    trades = records(spark, TRADE, rows)
    assert_same_rows(
        forecast_latest_day(trades).select("instance", "predicted"),
        [("a", 10.0), ("new", 10.0)],
    )
    assert (
        collect_rows(forecast_latest_day(trades.where("ds = 2")).select("predicted"))
        == [(None,)] * 2
    )


def test_detects_injected_anomalies_without_flagging_adjacent_rows(spark, small_slices):
    rng = random.Random(6)

    def make_snapshots(instance, scale, count):
        return [
            {
                "instance": instance,
                "at": 20 * step,
                "total_value": scale * rng.gauss(1, 0.001),
            }
            | {
                "cash": scale * rng.gauss(0.4, 0.01),
                "daily_pnl": scale * rng.gauss(0, 0.001),
                "margin": 0,
            }
            for step in range(count)
        ]

    history = make_snapshots("small", 1e4, 200) + make_snapshots("large", 1e8, 200)
    history[50]["cash"] = 1e15
    incoming = make_snapshots("small", 1e4, 60) + make_snapshots("unseen", 1e6, 60)
    injected = {
        10: ({"cash": math.nan}, "not_finite"),
        20: (dict.fromkeys(["total_value", "cash", "daily_pnl"], 0), "all_zero"),
        30: ({"cash": 1e5}, "cash_move"),
        40: ({"daily_pnl": -900}, "daily_pnl_move"),
        100: ({"margin": 9e5}, "margin_move"),
    }
    for offset, (overrides, _) in injected.items():
        incoming[offset] |= overrides
    scores = Baselines.learn(records(spark, SNAPSHOT, history)).score(
        records(spark, SNAPSHOT, incoming)
    )
    scores = scores.toArrow().to_pylist()
    detected = {row["src_offset"]: row["reason"] for row in scores if row["is_anomaly"]}
    assert detected == {offset: reason for offset, (_, reason) in injected.items()}
    assert len(scores) == 120
    assert {(row["instance"], row["baseline"]) for row in scores} == {
        ("small", "account"),
        ("unseen", "market"),
    }


@pytest.mark.parametrize(
    ("data_dir", "most_flagged"),
    [("awkward", 0.3), ("sf0.01", 0.03)],
    indirect=["data_dir"],
)
def test_scores_all_incoming_snapshots_with_low_anomaly_rate(
    spark, data_dir, most_flagged
):
    scores = PLANS["snapshot_anomaly_scores"](spark, data_dir).toArrow()
    query = "-- uses: topic_snapshots\nSELECT src_partition, src_offset FROM topic_snapshots WHERE happened IS NOT NULL"
    assert_same_rows(
        scores.select(["src_partition", "src_offset"]),
        run_reference_sql(query, data_dir),
    )
    assert (
        np.isfinite(scores["score"]).all()
        and 0 < np.mean(scores["is_anomaly"]) < most_flagged
    )
