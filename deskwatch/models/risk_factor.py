"""The first principal component of the one-minute returns of traded codes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import is_finite
from deskwatch.functions.epochs import MINUTE
from deskwatch.operators.events import event_window_start
from deskwatch.operators.trading import filter_valid_trades, vwap
from deskwatch.workspace import stage

_LANCZOS_BLOCK_SIZE = 16
# About four years of minutes. The driver holds several blocks of vectors of up to this length.
_MAX_VECTOR_LENGTH = 2_000_000
_RESIDUAL_TOLERANCE = 1e-8
_MOST_PASSES = 300


def minute_returns(trades: DataFrame) -> DataFrame:
    """Compute ``change``, the log return of each code's VWAP between consecutive minutes that both have trades."""
    prices_df = (
        filter_valid_trades(trades)
        .where(F.col("code") != "")
        .groupBy("code", event_window_start(MINUTE))
        .agg(vwap().alias("price"))
    )
    # Copy each price into the next minute's group to avoid a window function over a code's full history.
    age = F.col("age")
    exploded_df = prices_df.withColumn("age", F.explode(F.lit([0, MINUTE]))).withColumn(
        "start", F.col("start") + age
    )
    current_price, previous_price = (
        F.max(F.when(age == seconds, F.col("price"))) for seconds in (0, MINUTE)
    )
    returns_df = exploded_df.groupBy("code", "start").agg(
        F.log(F.try_divide(current_price, previous_price)).alias("change")
    )
    return returns_df.where(is_finite("change"))


def _gram_product(sparse_rows: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """Multiply the Gram matrix of ``sparse_rows`` by ``vectors`` in one pass, without materialising it."""

    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices = pc.list_parent_indices(batch["cells"]).to_numpy()
            col_indices, values = (
                field.to_numpy() for field in batch["cells"].flatten().flatten()
            )
            unique_indices, inverse = np.unique(col_indices, return_inverse=True)
            products = (
                np.bincount(
                    inverse,
                    values
                    * np.bincount(row_indices, values * vector[col_indices])[
                        row_indices
                    ],
                )
                for vector in vectors.T
            )
            yield pa.record_batch(
                [unique_indices, *products], ["index", *product_columns]
            )

    product_columns = [f"product_{i}" for i in range(vectors.shape[1])]
    partial_products_df = sparse_rows.mapInArrow(
        multiply_batches,
        ", ".join(["index int", *(f"{name} double" for name in product_columns)]),
    )
    return np.column_stack(
        partial_products_df.groupBy("index")
        .sum(*product_columns)
        .toArrow()
        .sort_by("index")
        .columns[1:]
    )


def _leading_eigenpair(sparse_rows: DataFrame, size: int) -> tuple[float, np.ndarray]:
    """Return the Gram matrix's largest eigenvalue and its eigenvector, using thick-restart block Lanczos."""
    basis = gram_products = np.zeros((size, 0))
    residuals = np.random.default_rng(0).normal(size=(size, _LANCZOS_BLOCK_SIZE))
    for _ in range(_MOST_PASSES):
        new_block = np.linalg.qr(np.hstack([basis, residuals]))[0][:, basis.shape[1] :]
        basis, gram_products = np.hstack([basis, new_block]), np.hstack(
            [gram_products, _gram_product(sparse_rows, new_block)]
        )
        eigenvalues, eigenvectors = (
            array[..., -2 * _LANCZOS_BLOCK_SIZE :]
            for array in np.linalg.eigh(basis.T @ gram_products)
        )
        basis, gram_products = basis @ eigenvectors, gram_products @ eigenvectors
        residuals = (gram_products - basis * eigenvalues)[:, -_LANCZOS_BLOCK_SIZE:]
        if np.linalg.norm(residuals[:, -1]) <= _RESIDUAL_TOLERANCE * eigenvalues[-1]:
            return float(eigenvalues[-1]), basis[:, -1]
    raise RuntimeError(f"the risk factor did not converge in {_MOST_PASSES} passes")


def _leading_eigenvector_weights(
    returns: DataFrame, column_key: str, row_key: str
) -> tuple[float, DataFrame]:
    """Return the largest eigenvalue, and its eigenvector as one ``weight`` per ``column_key`` value."""
    spark = returns.sparkSession
    labels = returns.select(column_key).distinct().toArrow().sort_by(column_key)
    index_df = spark.createDataFrame(
        labels.append_column("index", pa.array(range(len(labels)), pa.int32()))
    )
    sparse_rows_df = (
        returns.join(index_df, column_key)
        .groupBy(row_key)
        .agg(F.collect_list(F.struct("index", "change")).alias("cells"))
    )
    eigenvalue, eigenvector = _leading_eigenpair(
        stage(sparse_rows_df, "rows"), len(labels)
    )
    return eigenvalue, spark.createDataFrame(
        labels.append_column("weight", pa.array(eigenvector))
    )


def principal_factor_loadings(trades: DataFrame) -> DataFrame:
    """Compute each code's ``loading`` on the first uncentred principal component of the minute returns.

    The loadings have unit norm and a non-negative sum. ``factor_strength`` is the eigenvalue.
    The matrix is transposed if needed so that its larger dimension, codes or minutes, is distributed.
    """
    returns_df = stage(minute_returns(trades), "returns")
    codes_df = returns_df.groupBy("code").agg(F.count("*").alias("returns"))
    nonzero_df = returns_df.where(F.col("change") != 0)
    dimensions = nonzero_df.agg(
        F.count_distinct("code"), F.count_distinct("start")
    ).first()
    (num_columns, column_key), (_, row_key) = sorted(zip(dimensions, ["code", "start"]))
    if num_columns > _MAX_VECTOR_LENGTH:
        raise ValueError(
            f"there are more than {_MAX_VECTOR_LENGTH} of both codes and minutes"
        )
    if not num_columns:
        # All returns are zero, so any unit vector is an eigenvector; use equal loadings.
        return codes_df.withColumns(
            {
                "loading": F.lit(max(codes_df.count(), 1) ** -0.5),
                "factor_strength": F.lit(0.0),
            }
        )
    eigenvalue, weights_df = _leading_eigenvector_weights(
        nonzero_df, column_key, row_key
    )
    if column_key != "code":
        weights_df = (
            nonzero_df.join(weights_df, column_key)
            .groupBy("code")
            .agg(F.sum(F.col("change") * F.col("weight")).alias("weight"))
        )
    squared_norm, weight_sum = weights_df.agg(
        F.sum(F.col("weight") ** 2), F.sum("weight")
    ).first()
    loading = (
        F.zeroifnull("weight") / math.copysign(math.sqrt(squared_norm), weight_sum)
    ).alias("loading")
    return codes_df.join(weights_df, "code", "left").select(
        *codes_df.columns, loading, F.lit(eigenvalue).alias("factor_strength")
    )
