"""Detection of groups of the firm's own instances that repeatedly trade against each other.

A deal is a market, code, second, price and volume at which the firm both bought and sold. Two
instances are linked if they were on opposite sides of enough deals. Joining every buyer of a deal
to every seller would be quadratic in its participants. Instead, instances are hashed into blocks, and
each pair of blocks forms a tile, which receives a deal's buyers and sellers as arrays. A task counts a
tile's shared deals in a bounded matrix, and returns only partner counts and a spanning forest.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.operators.components import connected_components
from deskwatch.operators.joins import null_safe_join
from deskwatch.operators.trading import BUY, filter_buys_and_sells
from deskwatch.session import get_shuffle_partitions, repartition_by_keys
from deskwatch.workspace import stage

_DEAL_KEY = ("market_type", "code", "second", "price", "volume")
_PARTY_LIST_COLUMNS = ("row_buyers", "row_sellers", "column_buyers", "column_sellers")
_DEALS_PER_CHUNK = 2048


def _deal_parties(trades: DataFrame) -> DataFrame:
    """Return one row per ``deal``, participating ``instance`` and side."""
    sides_df = (
        filter_buys_and_sells(trades)
        .dropna(subset=["instance", "market_type", "code"])
        .select(*_DEAL_KEY, "instance", (F.col("side") == BUY).alias("buys"))
    )
    deal_keys_df = sides_df.groupBy(*_DEAL_KEY).agg(
        (F.min("buys") < F.max("buys")).alias("crossed")
    )
    crossed_df = null_safe_join(
        sides_df, deal_keys_df.where("crossed"), _DEAL_KEY, "left_semi"
    )
    return crossed_df.distinct().select(
        F.struct(*_DEAL_KEY).alias("deal"), "instance", "buys"
    )


def _assign_block_slots(
    parties: DataFrame, min_deals: int, block_size: int
) -> DataFrame:
    """Assign each instance with enough deals a ``block`` and a zero-based slot (``seat``) within it."""
    active_df = parties.groupBy("instance").count().where(F.col("count") >= min_deals)
    num_blocks = max(
        math.ceil(active_df.count() / block_size),
        math.isqrt(2 * get_shuffle_partitions(parties.sparkSession)),
    )
    blocks_df = active_df.select(
        "instance", F.pmod(F.xxhash64("instance"), F.lit(num_blocks)).alias("block")
    )
    return blocks_df.withColumn(
        "seat", F.row_number().over(Window.partitionBy("block").orderBy("instance")) - 1
    )


def _build_tiles(parties_with_slots: DataFrame) -> DataFrame:
    """Count ``deals`` per tile and distinct combination of buyer and seller slots in its two blocks."""
    is_buy = F.col("buys")
    buyers, sellers = (
        F.sort_array(F.collect_list(F.when(condition, F.col("seat"))))
        for condition in (is_buy, ~is_buy)
    )
    slot_lists_df = parties_with_slots.groupBy("deal", "block").agg(
        buyers.alias("buyers"), sellers.alias("sellers")
    )
    deal_blocks_df = slot_lists_df.withColumn(
        "others", F.collect_list("block").over(Window.partitionBy("deal"))
    )
    block_pairs_df = repartition_by_keys(deal_blocks_df, "deal", "block").withColumn(
        "other", F.explode("others")
    )
    tile_coords = {
        "row": F.least("block", "other"),
        "column": F.greatest("block", "other"),
    }
    deals_df = (
        block_pairs_df.withColumns(tile_coords)
        .groupBy("deal", *tile_coords)
        .agg(
            *(
                F.first(
                    F.when(F.col("block") == F.col(axis), F.col(side)), ignorenulls=True
                ).alias(f"{axis}_{side}")
                for axis in tile_coords
                for side in ("buyers", "sellers")
            )
        )
    )
    return deals_df.groupBy(*tile_coords, *_PARTY_LIST_COLUMNS).agg(
        F.count("*").alias("deals")
    )


def _make_tile_linker(
    min_deals: int, num_slots: int
) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Build an Arrow function that returns each linked slot's partner count and component root within a tile."""

    def build_incidence_matrix(slots: pa.ListArray) -> np.ndarray:
        matrix = np.zeros((len(slots), num_slots))
        matrix[
            np.repeat(np.arange(len(slots)), slots.value_lengths()), slots.flatten()
        ] = 1
        return matrix

    def find_roots(adjacency: np.ndarray) -> np.ndarray:
        roots = np.full(len(adjacency), -1)
        for node in np.flatnonzero(adjacency.any(axis=1)):
            frontier = [node] if roots[node] < 0 else []
            while len(frontier):
                roots[frontier] = node
                frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
        return roots

    def link_tile(
        tile_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        deal_counts = np.zeros((num_slots, num_slots))
        blocks = np.array([block.as_py() for block in tile_key])
        chunks = (
            batch.slice(offset, _DEALS_PER_CHUNK)
            for batch in batches
            for offset in range(0, len(batch), _DEALS_PER_CHUNK)
        )
        for chunk in chunks:
            row_buyers, row_sellers, column_buyers, column_sellers = (
                build_incidence_matrix(chunk[name]) for name in _PARTY_LIST_COLUMNS
            )
            weights = chunk["deals"].to_numpy()
            # Avoid double-counting a deal in which both instances bought and sold.
            deal_counts += (row_buyers.T * weights) @ column_sellers + (
                row_sellers.T * weights
            ) @ column_buyers
            deal_counts -= ((row_buyers * row_sellers).T * weights) @ (
                column_buyers * column_sellers
            )
        adjacency = deal_counts >= min_deals
        if blocks[0] == blocks[1]:
            np.fill_diagonal(adjacency, False)
        else:
            adjacency = np.block(
                [
                    [np.zeros_like(adjacency), adjacency],
                    [adjacency.T, np.zeros_like(adjacency)],
                ]
            )
        nodes = np.flatnonzero((roots := find_roots(adjacency)) >= 0)
        node_columns = {
            "block": blocks[nodes // num_slots],
            "seat": nodes % num_slots,
            "partners": adjacency[nodes].sum(axis=1),
        }
        yield pa.record_batch(
            node_columns
            | {
                "root_block": blocks[roots[nodes] // num_slots],
                "root_seat": roots[nodes] % num_slots,
            }
        )

    return link_tile


def crossing_groups(
    trades: DataFrame, min_deals: int = 3, block_size: int = 512
) -> DataFrame:
    """Return each linked instance with its partner count and the ID and size of its connected component."""
    parties_df = stage(_deal_parties(trades), "parties")
    slots_df = stage(_assign_block_slots(parties_df, min_deals, block_size), "seats")
    link_tile = _make_tile_linker(
        min_deals, 1 + (slots_df.agg(F.max("seat")).first()[0] or 0)
    )
    grouped_tiles = repartition_by_keys(
        _build_tiles(parties_df.join(slots_df, "instance")), "row", "column"
    ).groupBy("row", "column")
    forest_df = grouped_tiles.applyInArrow(
        link_tile,
        "block long, seat long, partners long, root_block long, root_seat long",
    )
    roots_df = slots_df.toDF("root", "root_block", "root_seat")
    forest_df = stage(
        forest_df.join(slots_df, ["block", "seat"]).join(
            roots_df, ["root_block", "root_seat"]
        ),
        "trees",
    )

    groups_df = connected_components(forest_df.select("instance", "root")).toDF(
        "instance", "group_id"
    )
    members_df = (
        forest_df.groupBy("instance")
        .agg(F.sum("partners").alias("partners"))
        .join(groups_df, "instance")
    )
    return null_safe_join(
        members_df,
        groups_df.groupBy("group_id").agg(F.count("*").alias("group_size")),
        ["group_id"],
    )
