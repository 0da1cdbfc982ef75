"""Portfolio overlap: for each account, find the peers with the most similar holdings.

A self-join on code would be quadratic in the number of holders of a popular code. Instead, this
module runs an exact top-k search with upper-bound pruning, based on MaxScore (Turtle and Flood,
1995) and block-max indexes (Ding and Suel, 2011). A ``bet`` is a code with its direction (long or
short), and a ``stake`` is its absolute market value.

1. Each account is scored against a seed block containing the largest portfolios in its market.
   Its k-th best score becomes the threshold (``bar``) that any other peer must beat.
2. Its bets are sorted from most to least popular. If a peer's rarest shared bet has index j, its
   score is at most the sum of the account's stakes before j plus their common stake in j. Popular
   bets whose running total stays below the threshold are therefore skipped.
3. For the remaining bets, holders are grouped into blocks by stake. A block is scanned only if its
   maximum stake and minimum instance name (the tie-breaker) could beat the threshold.

A task scores one tile (a block of accounts against a block of peers) at a time and emits at most k
peers per account. Bounds and scores sum the same stakes in the same order, so floating-point
rounding cannot prune a valid peer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions.epochs import truncating_divide
from deskwatch.messages import ACCOUNT_KEY
from deskwatch.operators.joins import null_safe_join
from deskwatch.operators.positions import latest_holdings
from deskwatch.operators.timeline import Timeline, running_sum
from deskwatch.session import repartition_by_keys
from deskwatch.workspace import stage

_BET_KEY = ["market_type", "bet"]
_PEER_MATCH_SCHEMA = "instance string, market_type string, peer string, shared_codes bigint, overlap double"
_NUM_SALTS = 64


def _build_portfolios(reports: DataFrame) -> DataFrame:
    """Collect each account's (bet, stake) ``portfolio``, at most one report in size, and its ``total`` stake."""
    market_value = F.col("market_value")
    stakes = latest_holdings(
        reports.dropna(subset=list(ACCOUNT_KEY)), ACCOUNT_KEY
    ).select(
        *ACCOUNT_KEY,
        F.concat(F.when(market_value > 0, "+").otherwise("-"), "code").alias("bet"),
        F.abs(market_value).alias("stake"),
    )
    # The prefix makes bets sort from most to least popular.
    sortable_bet = F.concat((10**12 - F.col("count")).cast("string"), "bet").alias(
        "bet"
    )
    return (
        null_safe_join(stakes, stakes.groupBy(*_BET_KEY).count(), _BET_KEY)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct(sortable_bet, "stake"))).alias(
                "portfolio"
            ),
            F.sum("stake").alias("total"),
        )
    )


def _assign_blocks(
    df: DataFrame, keys: Sequence[str], sort_col: str, block_size: int
) -> DataFrame:
    """Add a ``block`` index that buckets each key's accounts into groups of ``block_size``, by descending ``sort_col``."""
    df = df.withColumn("smallness", -F.col(sort_col))
    ranked = Timeline(df, keys, ["smallness", "instance"]).scan(
        df, block=running_sum(F.lit(1))
    )
    return ranked.withColumn(
        "block", truncating_divide(F.col("block") - 1, block_size)
    ).drop("smallness")


def _make_tile_scorer(top_k: int) -> Callable[[pa.Table], pa.Table]:
    """Return a function that finds each account's top peers in a tile. Peer rows are those with a null ``bar``."""

    def build_inverted_index(
        table: pa.Table, bets: pa.Array
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each of ``bets``, return the indices of the rows in ``table`` that hold it, and their stakes."""
        held_bets, stakes = pc.list_flatten(table["portfolio"]).flatten()
        bet_indices = pc.index_in(held_bets, bets).fill_null(len(bets)).to_numpy()
        order = bet_indices.argsort()
        row_indices, stakes = (
            pc.list_parent_indices(table["portfolio"]).to_numpy()[order],
            stakes.to_numpy()[order],
        )
        offsets = bet_indices[order].searchsorted(np.arange(len(bets) + 1)).tolist()
        return [
            (row_indices[start:end], stakes[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]

    def score_tile(tile: pa.Table) -> pa.Table:
        accounts = tile.filter(tile["bar"].is_valid())
        peers = tile.filter(tile["bar"].is_null()).sort_by("instance")
        account_bets, peer_bets = (
            pc.list_flatten(table["portfolio"]).flatten()[0].unique()
            for table in (accounts, peers)
        )
        common_bets = account_bets.filter(pc.is_in(account_bets, peer_bets)).sort()
        overlap = np.zeros((len(accounts), len(peers)))
        shared_counts = np.zeros(overlap.shape, np.int64)
        for (account_indices, stakes), (peer_indices, peer_stakes) in zip(
            build_inverted_index(accounts, common_bets),
            build_inverted_index(peers, common_bets),
        ):
            flat_indices = account_indices[:, None] * len(peers) + peer_indices
            overlap.ravel()[flat_indices] += np.minimum(stakes[:, None], peer_stakes)
            shared_counts.ravel()[flat_indices] += 1
        self_indices = (
            pc.index_in(accounts["instance"], peers["instance"])
            .fill_null(-1)
            .to_numpy()
        )
        overlap[self_indices >= 0, self_indices[self_indices >= 0]] = 0

        matches = []
        all_account_indices = np.arange(len(accounts))
        for _ in range(top_k):
            best_indices = all_account_indices, overlap.argmax(axis=1)
            match_cols = {
                "peer": peers["instance"].take(best_indices[1]),
                "shared_codes": shared_counts[best_indices],
                "overlap": overlap[best_indices],
            }
            meets_threshold = (overlap[best_indices] > 0) & (
                overlap[best_indices] >= accounts["bar"].to_numpy()
            )
            matches.append(
                pa.table(
                    {name: accounts[name] for name in ACCOUNT_KEY} | match_cols
                ).filter(meets_threshold)
            )
            overlap[best_indices] = 0
        return pa.concat_tables(matches)

    return score_tile


def _search_peers(
    query_accounts: DataFrame, peers: DataFrame, keys: Sequence[str], top_k: int
) -> DataFrame:
    """Find each query account's top peers among those with the same ``keys`` and ``peer_block``."""
    peer_block_keys = [*keys, "peer_block"]
    tile_keys = [*peer_block_keys, "block"]
    # A peer block may be replicated to many tiles, so salt the join to spread that work across tasks.
    salted_tiles = (
        query_accounts.select(tile_keys)
        .distinct()
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))))
    )
    salted_peers = peers.select(
        *peer_block_keys,
        "instance",
        "portfolio",
        F.pmod(F.hash("instance"), F.lit(_NUM_SALTS)).alias("salt"),
    )
    replicated_peers = (
        repartition_by_keys(salted_peers, *peer_block_keys, "salt")
        .join(
            repartition_by_keys(salted_tiles, *peer_block_keys, "salt"),
            [*peer_block_keys, "salt"],
        )
        .drop("salt")
    )
    tile_rows = query_accounts.select(
        *tile_keys, "instance", "portfolio", "bar"
    ).unionByName(replicated_peers, allowMissingColumns=True)
    return (
        repartition_by_keys(tile_rows, *tile_keys)
        .groupBy(tile_keys)
        .applyInArrow(_make_tile_scorer(top_k), _PEER_MATCH_SCHEMA)
    )


def _select_top_peers(matches: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` peers per account, deduplicating peers found through several bets."""
    rank = (
        F.dense_rank()
        .over(Window.partitionBy(*ACCOUNT_KEY).orderBy(F.desc("overlap"), "peer"))
        .alias("place")
    )
    return (
        matches.select(*ACCOUNT_KEY, rank, "peer", "shared_codes", "overlap")
        .where(F.col("place") <= top_k)
        .distinct()
    )


def _explode_stakes(accounts: DataFrame, block_size: int) -> DataFrame:
    """Return one row per stake, with the sum of the account's earlier stakes (``before``), ``shelf`` and ``block``.

    A portfolio is replicated for each block it is compared with. To limit this, if a market has
    fewer blocks than its average portfolio has bets, all bets share the market-level blocks;
    otherwise each bet has its own. ``shelf`` identifies which set of blocks is used.
    """
    markets = accounts.groupBy("market_type").agg(
        (F.max("block") < F.avg(F.size("portfolio"))).alias("shared")
    )
    preceding_window = (
        Window.partitionBy(*ACCOUNT_KEY)
        .orderBy("bet")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stakes = repartition_by_keys(
        null_safe_join(accounts, markets, ["market_type"]), *ACCOUNT_KEY
    ).select(
        *ACCOUNT_KEY,
        "shared",
        F.col("block").alias("market_block"),
        F.inline("portfolio"),
    )
    stakes = stakes.withColumn(
        "before", F.zeroifnull(F.sum("stake").over(preceding_window))
    )
    stakes = _assign_blocks(stakes, _BET_KEY, "stake", block_size)
    block_group = F.when(F.col("shared"), "").otherwise(F.col("bet")).alias("shelf")
    block = (
        F.when(F.col("shared"), F.col("market_block"))
        .otherwise(F.col("block"))
        .alias("block")
    )
    return stakes.select(
        *ACCOUNT_KEY,
        "bet",
        "stake",
        "before",
        (F.col("market_block") == 0).alias("seed"),
        block_group,
        block,
    )


def _find_remaining_candidates(
    accounts: DataFrame, seed_matches: DataFrame, top_k: int, block_size: int
) -> DataFrame:
    """Return candidate matches covering the non-seed peers that beat an account's threshold.

    Pruning operates on individual stakes. Portfolios are joined only to the rows that remain.
    """
    thresholds = seed_matches.where(F.col("place") == top_k).select(
        *ACCOUNT_KEY, F.col("overlap").alias("bar"), "peer"
    )
    stakes = stage(_explode_stakes(accounts, block_size), "stakes")
    peers = stakes.where(~F.col("seed")).withColumnRenamed("block", "peer_block")
    block_stats = peers.groupBy(*_BET_KEY, "peer_block").agg(
        F.max("stake").alias("largest"), F.min("instance").alias("first")
    )

    upper_bound = F.col("before") + F.least("stake", "largest")
    threshold = F.col("bar")
    salted_keys = [*_BET_KEY, "salt"]
    candidate_stakes = stakes.join(thresholds, list(ACCOUNT_KEY), "left").fillna(
        {"bar": 0.0}
    )
    # Each holder of a popular bet is checked against all of that bet's blocks, so salt the join to reduce skew.
    candidate_stakes = candidate_stakes.where(
        F.col("before") + F.col("stake") >= threshold
    ).withColumn("salt", F.col("block") % _NUM_SALTS)
    salted_block_stats = block_stats.join(
        candidate_stakes.select(salted_keys).distinct(), _BET_KEY
    )
    candidate_blocks = repartition_by_keys(candidate_stakes, *salted_keys).join(
        repartition_by_keys(salted_block_stats, *salted_keys), salted_keys
    )
    candidate_blocks = candidate_blocks.where(
        (upper_bound > threshold)
        | ((upper_bound == threshold) & (F.col("first") < F.col("peer")))
    )
    query_accounts = stage(
        candidate_blocks.select(
            *ACCOUNT_KEY, "shelf", "block", "peer_block", "bar"
        ).distinct(),
        "seekers",
    )

    block_group_keys = ["market_type", "shelf"]
    candidate_peers = (
        peers.select(*ACCOUNT_KEY, "shelf", "peer_block")
        .distinct()
        .join(query_accounts, [*block_group_keys, "peer_block"], "left_semi")
    )
    portfolios = accounts.select(*ACCOUNT_KEY, "portfolio")
    return _search_peers(
        *(
            df.join(portfolios, list(ACCOUNT_KEY))
            for df in (query_accounts, candidate_peers)
        ),
        block_group_keys,
        top_k,
    )


def closest_peers(
    reports: DataFrame, top_k: int = 3, block_size: int = 1024
) -> DataFrame:
    """Return each account's ``top_k`` peers by overlap, using the latest report of each account.

    Overlap is the sum of the smaller holding over all codes that both hold in the same direction.
    """
    accounts = _assign_blocks(
        stage(_build_portfolios(reports), "portfolios"),
        ["market_type"],
        "total",
        block_size,
    )
    seeds = accounts.where(F.col("block") == 0).withColumnRenamed("block", "peer_block")
    query_accounts = accounts.withColumns(
        {"bar": F.lit(0.0), "peer_block": F.lit(0).cast("long")}
    )
    seed_matches = _select_top_peers(
        _search_peers(query_accounts, seeds, ["market_type"], top_k), top_k
    )
    if accounts.where(F.col("block") > 0).isEmpty():
        return seed_matches
    seed_matches = stage(seed_matches, "first-picks")
    return _select_top_peers(
        seed_matches.drop("place").union(
            _find_remaining_candidates(accounts, seed_matches, top_k, block_size)
        ),
        top_k,
    )
