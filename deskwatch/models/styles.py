"""Trading styles: k-means clustering of accounts by fill value, fills per order and codes traded."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import is_positive
from deskwatch.messages import ACCOUNT_KEY
from deskwatch.operators.events import ACCOUNT_DAY_KEY, deduplicate_by_offset
from deskwatch.workspace import stage

FEATURES = ("fill_value", "fills_per_order", "codes")

Centroids = tuple[tuple[float, ...], ...]

# Coordinates are quantised so that their sums are exact and independent of partitioning.
_QUANTISATION_STEP = 2.0**-16
_NUM_RESTARTS = 200
# A run has converged when an iteration lowers its mean squared distance by less than this. That
# distance starts at no more than the number of features, so every run is guaranteed to converge.
_MIN_IMPROVEMENT = 1e-4


def account_features(trades: DataFrame) -> DataFrame:
    """Compute each account's mean fill value, fills per order, and number of distinct codes traded."""
    required_columns = [*ACCOUNT_DAY_KEY, "order_ref", "code"]
    fills_df = deduplicate_by_offset(
        trades.dropna(subset=required_columns).where(is_positive("value")),
        *required_columns,
        "value",
    )
    return fills_df.groupBy(*ACCOUNT_KEY).agg(
        F.avg("value").alias("fill_value"),
        (F.count("*") / F.count_distinct("ds", "order_ref")).alias("fills_per_order"),
        F.count_distinct("code").alias("codes"),
    )


def _standardise_features(features: DataFrame) -> list[Column]:
    """Scale the log features to mean 0 and variance 1 across accounts; constant features become 0."""
    log_features = [F.log(name) for name in FEATURES]
    moments = features.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    return [
        (
            F.rint((feature - mean) / stddev / _QUANTISATION_STEP) * _QUANTISATION_STEP
            if stddev and stddev > 1e-12
            else F.lit(0.0)
        )
        for feature, (mean, stddev) in zip(log_features, moments)
    ]


def _init_centroids(points: DataFrame, num_clusters: int) -> list[Centroids]:
    """Initialise all runs with k-means++; each pass samples one centroid per run, weighted by squared distance."""
    run_centroids = [[] for _ in range(_NUM_RESTARTS)]
    hash_multipliers = np.random.default_rng(0).integers(
        2**64, size=(_NUM_RESTARTS, num_clusters), dtype=np.uint64
    ) | np.uint64(1)

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (*feature_arrays, seeds), candidates = (
                column.to_numpy() for column in batch.columns
            ), []
            for run, centroids in enumerate(run_centroids):
                squared_distances = [
                    sum(
                        (feature - coord) ** 2
                        for feature, coord in zip(feature_arrays, centroid)
                    )
                    for centroid in centroids
                ]
                uniform = (
                    (
                        seeds.view(np.uint64) * hash_multipliers[run, len(centroids)]
                        >> np.uint64(12)
                    )
                    + 0.5
                ) / 2**52
                # Weighted sampling: the argmax of weight / Exp(1) picks a point with probability proportional to its weight.
                scores = np.min(squared_distances or [1.0], axis=0) / -np.log(uniform)
                candidates.append(
                    {
                        "run": run,
                        "score": scores.max(),
                        "point": [
                            feature[scores.argmax()] for feature in feature_arrays
                        ],
                    }
                )
            yield pa.RecordBatch.from_pylist(candidates)

    for _ in range(num_clusters):
        candidates_df = points.mapInArrow(
            sample_candidates, "run long, score double, point array<double>"
        ).where("score > 0")
        for run, point in (
            candidates_df.groupBy("run").agg(F.max_by("point", "score")).collect()
        ):
            run_centroids[run].append(tuple(point))
    return [tuple(sorted(centroids)) for centroids in run_centroids if centroids]


def _cluster_means(
    points: DataFrame, run_centroids: list[Centroids]
) -> list[dict[tuple[float, ...], int]]:
    """For each run, assign points to their nearest centroid and map each cluster's mean to its size."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feature_arrays = [batch[name].to_numpy() for name in FEATURES]
            partial_sums = []
            for run, centroids in enumerate(map(np.array, run_centroids)):
                assignments = sum(
                    (feature - coords[:, None]) ** 2
                    for feature, coords in zip(feature_arrays, centroids.T)
                ).argmin(axis=0)
                sums = [
                    np.bincount(assignments, weights)
                    for weights in (None, *feature_arrays)
                ]
                partial_sums.append(
                    [np.full(len(sums[0]), run), np.arange(len(sums[0])), *sums]
                )
            yield pa.record_batch(
                list(map(np.concatenate, zip(*partial_sums))),
                ["run", "cluster", "size", *FEATURES],
            )

    schema = ", ".join(
        ["run long, cluster long, size long", *(f"{name} double" for name in FEATURES)]
    )
    means = [{} for _ in run_centroids]
    totals_df = (
        points.mapInArrow(compute_partial_sums, schema)
        .where("size > 0")
        .groupBy("run", "cluster")
        .sum("size", *FEATURES)
    )
    for run, _, size, *sums in totals_df.collect():
        means[run][tuple(total / size for total in sums)] = size
    return means


def _fit_best_centroids(
    points: DataFrame, initial_centroids: list[Centroids]
) -> Centroids:
    """Run Lloyd's algorithm and return the best centroids; each pass over the data updates all unconverged runs.

    Runs are scored by explained variance (total variance minus k-means cost), so higher is better.
    """
    active_scores = dict.fromkeys(initial_centroids, -1.0)
    best = (-1.0, ((0.0,) * len(FEATURES),))
    while active_scores:
        previous_scores, active_scores = active_scores, {}
        for previous_centroids, sizes in zip(
            previous_scores, _cluster_means(points, list(previous_scores))
        ):
            centroids = tuple(sorted(sizes))
            score = sum(
                sizes[centroid] * coord**2
                for centroid in centroids
                for coord in centroid
            ) / sum(sizes.values())
            best = max(best, (score, centroids))
            if (
                score - previous_scores[previous_centroids] >= _MIN_IMPROVEMENT
                and centroids != previous_centroids
            ):
                active_scores[centroids] = score
    return best[1]


def cluster_styles(trades: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each account's features and ``cluster``; the result is deterministic for the same trades.

    A single k-means run often ends in a poor local optimum, so many seeded restarts share the same
    passes over all accounts. Only their centroids are collected to the driver.
    """
    features_df = stage(account_features(trades), "account-features")
    scaled_features = _standardise_features(features_df)
    points_df = features_df.select(*scaled_features, F.xxhash64(*ACCOUNT_KEY)).toDF(
        *FEATURES, "seed"
    )
    centroids = _fit_best_centroids(points_df, _init_centroids(points_df, num_clusters))
    distances = F.array(
        *(
            sum(
                (feature - coord) ** 2
                for feature, coord in zip(scaled_features, centroid)
            )
            for centroid in centroids
        )
    )
    return features_df.withColumn(
        "cluster", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )
