"""Near-duplicate detection with bottom-k MinHash.

1. Compute a sketch for each distinct text: the k smallest values of one hash function over its shingles.
2. Find overlapping sketches with an inverted index. Linked texts share enough values that each can
   omit its most frequent ones (prefix filtering), which keeps boilerplate out of the index.
3. Merge posting lists with the same smallest node into a neighbourhood, and split it into tiles of
   bounded size. Within a tile, filter pairs by the union sketch and verify them by exact Jaccard similarity.
4. If a neighbourhood spans several tiles, compare texts across them. Pairs within its largest component
   are skipped, so the cost of a very large cluster of near duplicates is linear in its size.

Candidate pairs are never materialized: each tile returns only its component merges.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.llm.batches import lengths_to_offsets, to_list_array
from deskwatch.llm.bottom_k import SimilarityRule, min_sketch_overlap, shingle_sets
from deskwatch.llm.frames import map_texts, materialize, spare_name, text_key
from deskwatch.operators.components import connected_components
from deskwatch.operators.joins import null_safe_join
from deskwatch.session import repartition_by_keys

# Even a short text counts as 1 / _MAX_TEXTS_PER_TILE of a tile, which bounds the comparisons per tile.
_MAX_TEXTS_PER_TILE = 500


def _sketch_distinct_texts(texts_df: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the ``node`` id, minimum ``id``, sizes and sketch of each distinct text that has words."""

    def sketch_batch(texts: pa.Array, keys: pa.Array, ids: pa.Array) -> dict:
        shingle_hashes = shingle_sets(texts, rule.width)
        sizes = np.array([len(shingles) for shingles in shingle_hashes], np.int64)
        values = np.concatenate(
            [shingles[: rule.sketch_size] for shingles in shingle_hashes]
        )
        sketches = to_list_array(
            values, lengths_to_offsets(np.minimum(sizes, rule.sketch_size))
        )
        return {
            "key": keys,
            "n_bytes": pc.binary_length(texts),
            "n_shingles": sizes,
            "sketch": sketches,
            "id": ids,
        }

    id_type = texts_df.schema["id"].dataType.simpleString()
    sketches_df = map_texts(
        texts_df,
        sketch_batch,
        f"key binary, n_bytes int, n_shingles long, sketch array<long>, id {id_type}",
    )
    distinct_df = (
        sketches_df.where("n_shingles > 0")
        .groupBy(sketches_df.columns[:-1])
        .agg(F.min("id").alias("id"))
    )
    # Sort so that a retried task assigns the same node ids.
    return materialize(
        distinct_df.sortWithinPartitions("key").withColumn(
            "node", F.monotonically_increasing_id()
        ),
        "sketches",
    )


def _min_overlap(set_size: Column, rule: SimilarityRule) -> Column:
    """Return the minimum number of sketch values that a set of ``set_size`` shares with any linked set.

    If the union of the two sets fits in a sketch, the overlap is their full intersection. Otherwise
    the union sketch contains at most all the values in their symmetric difference, and only very
    rarely so many that the pair fails the similarity estimate.
    """
    numerator = rule.threshold.numerator
    denominator = rule.threshold.denominator
    max_unshared = F.floor(set_size * (denominator - numerator) / numerator)
    return F.least(
        F.ceil(set_size * numerator / denominator),
        F.greatest(rule.sketch_size - max_unshared, F.lit(rule.agreement)),
    )


def _candidate_neighbourhoods(nodes_df: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return (``head``, ``node``) rows such that any two linked texts share at least one head."""
    values_df = nodes_df.select(
        "node", "n_shingles", F.explode("sketch").alias("value")
    )
    shared_values_df = values_df.groupBy("value").count().where("count > 1")
    rarest_first_df = (
        null_safe_join(values_df, shared_values_df, ["value"])
        .groupBy("node", "n_shingles")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "value")))["value"].alias(
                "values"
            )
        )
    )
    # Prefix filter: the rarest of n shared values cannot be among either sketch's n - 1 most frequent.
    prefix_length = F.greatest(
        F.size("values") - _min_overlap(F.col("n_shingles"), rule) + 1, F.lit(0)
    ).cast("int")
    postings_df = materialize(
        rarest_first_df.select(
            "node", F.explode(F.slice("values", 1, prefix_length)).alias("value")
        ),
        "postings",
    )
    heads_df = postings_df.groupBy("value").agg(
        F.min("node").alias("head"), F.count("*").alias("members")
    )
    return (
        null_safe_join(postings_df, heads_df.where("members > 1"), ["value"])
        .select("head", "node")
        .distinct()
    )


def _block_id(n_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _link_tiles(
    tiles_df: DataFrame, texts_df: DataFrame, rule: SimilarityRule
) -> DataFrame:
    def link_tile(tile: pa.Table) -> pa.Table:
        return rule.link_tile(tile)

    tile_texts_df = tiles_df.join(texts_df, "node").select(
        "head", "row", "column", "component", "text"
    )
    grouped = repartition_by_keys(tile_texts_df, "head", "row", "column").groupBy(
        "head", "row", "column"
    )
    return materialize(
        grouped.applyInArrow(link_tile, "node long, component long"), "links"
    )


def _intra_block_tiles(members_df: DataFrame) -> DataFrame:
    """Build one tile per neighbourhood block, replicating the head to each so clusters connect across blocks."""
    head_blocks = F.when(
        F.col("node") == F.col("head"), F.sequence(F.lit(0), F.col("blocks") - 1)
    )
    tiles_df = members_df.withColumn(
        "row", F.explode(head_blocks.otherwise(F.array(_block_id("blocks"))))
    )
    return tiles_df.select(
        "head",
        "row",
        F.col("row").alias("column"),
        "node",
        F.col("node").alias("component"),
    )


def _cross_block_tiles(members_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Build tiles covering every pair of texts in a neighbourhood, except pairs within its largest component."""
    members_df = members_df.join(components_df, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    loads_df = members_df.groupBy("head", "component").agg(F.sum("load").alias("load"))
    largest = F.max(F.struct("load", "component"))
    block_counts_df = loads_df.groupBy("head").agg(
        largest["component"].alias("major"),
        F.ceil(largest["load"]).alias("major_blocks"),
        F.ceil(F.sum("load") - largest["load"]).alias("other_blocks"),
    )
    members_df = null_safe_join(
        members_df, block_counts_df.where("other_blocks > 0"), ["head"]
    )
    in_largest = F.col("component") == F.col("major")
    n_other_blocks = F.col("other_blocks")
    block = F.when(in_largest, n_other_blocks + _block_id("major_blocks")).otherwise(
        _block_id(n_other_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        n_other_blocks - 1 + F.when(in_largest, 0).otherwise(F.col("major_blocks")),
    )
    tiles_df = members_df.select(
        "head",
        "node",
        "component",
        block.alias("block"),
        F.explode(partner_blocks).alias("partner"),
    )
    row = F.least("block", "partner")
    column = F.greatest("block", "partner")
    return tiles_df.select(
        "head", row.alias("row"), column.alias("column"), "node", "component"
    )


def _find_components(
    texts_df: DataFrame, nodes_df: DataFrame, rule: SimilarityRule, tile_bytes: int
) -> DataFrame:
    """Return ``node`` and ``component`` for every text that is linked to another."""
    load = F.least(
        F.greatest(F.col("n_bytes") / tile_bytes, F.lit(1 / _MAX_TEXTS_PER_TILE)),
        F.lit(1.0),
    )
    node_loads_df = nodes_df.select("node", "key", "id", load.alias("load"))
    members_df = materialize(
        _candidate_neighbourhoods(nodes_df, rule).join(node_loads_df, "node"),
        "neighbourhoods",
    )
    # The candidates grow with the corpus, so don't broadcast them. A shuffle hash join avoids sorting the texts.
    candidate_keys_df = (
        members_df.select("key", "id", "node").distinct().hint("shuffle_hash")
    )
    candidates_df = materialize(
        null_safe_join(texts_df, candidate_keys_df, ["key", "id"])
        .select("node", "text")
        .distinct(),
        "candidates",
    )
    members_df = null_safe_join(
        members_df,
        members_df.groupBy("head").agg(F.ceil(F.sum("load")).alias("blocks")),
        ["head"],
    )

    components_df = connected_components(
        _link_tiles(_intra_block_tiles(members_df), candidates_df, rule)
    )
    cross_tiles_df = materialize(
        _cross_block_tiles(members_df.where("blocks > 1"), components_df), "tiles"
    )
    if cross_tiles_df.isEmpty():
        return components_df
    return connected_components(
        components_df.union(_link_tiles(cross_tiles_df, candidates_df, rule))
    )


def _find_duplicate_clusters(
    docs: DataFrame,
    text: str,
    doc_id: str,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_size: int = 128,
    miss_rate: float = 1e-9,
    tile_bytes: int = 2**21,
) -> DataFrame:
    """Return ``key``, ``n_shingles`` and ``first`` for each distinct text that has words.

    ``first`` identifies the cluster's representative: the smallest ``id`` in the text's component
    and that row's ``key``.
    """
    min_overlap = min_sketch_overlap(sketch_size, threshold, miss_rate)
    if min_overlap < 1:
        raise ValueError(
            f"sketches of {sketch_size} values would miss more than {miss_rate} of the links"
        )
    rule = SimilarityRule(
        shingle_words,
        Fraction(threshold).limit_denominator(10**6),
        sketch_size,
        min_overlap,
    )
    texts_df = docs.select(
        F.col(text).alias("text"),
        text_key(text).alias("key"),
        F.col(doc_id).alias("id"),
    )
    nodes_df = _sketch_distinct_texts(texts_df, rule)
    components_df = _find_components(texts_df, nodes_df, rule, tile_bytes)
    sort_key = F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")
    representatives_df = (
        nodes_df.join(components_df, "node")
        .groupBy("component")
        .agg(F.min(sort_key).alias("first"))
    )
    clusters_df = nodes_df.join(
        null_safe_join(components_df, representatives_df, ["component"]), "node", "left"
    )
    return materialize(
        clusters_df.select(
            "key", "n_shingles", F.coalesce("first", sort_key).alias("first")
        ),
        "classes",
    )


def find_near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", **options
) -> DataFrame:
    """Return one row per document with its id, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are split into words on ASCII whitespace, and A to Z are lowercased. Two documents are
    linked if the Jaccard similarity of their shingle sets is at least the threshold.
    ``component_id`` is the smallest id in the connected component, and ``kept`` is true if it equals
    the row's id. The options are:

    - ``shingle_words`` (5): words per shingle; a shorter text is a single shingle.
    - ``threshold`` (0.8): the minimum similarity, compared exactly as a fraction.
    - ``sketch_size`` (128): the number of hash values per sketch.
    - ``miss_rate`` (1e-9): the allowed probability that the sketch estimate rejects a true link.
    - ``tile_bytes`` (2 MiB): the size of a block of texts; a task holds two blocks at a time.

    A text that is null or has no words has no shingles and forms its own component. Null ids sort
    last, so ``component_id`` is null only if all ids in the component are. Duplicate rows get
    identical results. The input is read several times, so it must be deterministic.
    """
    clusters_df = _find_duplicate_clusters(docs, text, doc_id, **options)
    joined_df = docs.select(
        F.col(doc_id).alias("id"), text_key(text).alias("key")
    ).join(clusters_df, "key", "left")
    component_id = F.coalesce("first.id", "id")
    return joined_df.select(
        F.col("id").alias(doc_id),
        F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", **options
) -> DataFrame:
    """Keep only the row with the smallest id, unchanged, from each :func:`find_near_duplicates` component.

    Exact duplicate rows are also reduced to one. Rows without words are never linked and are all kept.
    """
    key_col, min_id_col = map(spare_name, ("key", "least"))
    representatives_df = (
        _find_duplicate_clusters(docs, text, doc_id, **options)
        .where("first.key = key")
        .select("key", "first.id")
        .toDF(key_col, min_id_col)
    )
    joined_df = docs.withColumn(key_col, text_key(text)).join(
        representatives_df, key_col
    )
    # A range predicate keeps the id out of the join keys, so dropDuplicates needs no extra shuffle.
    row_id = F.struct(F.col(doc_id).alias("id"))
    min_id = F.struct(F.col(min_id_col).alias("id"))
    deduplicated_df = (
        joined_df.where(row_id.between(min_id, min_id))
        .dropDuplicates([key_col])
        .drop(key_col, min_id_col)
    )
    return deduplicated_df.union(docs.where(~F.coalesce(text, F.lit("")).rlike(r"\S")))
