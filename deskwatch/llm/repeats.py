"""Exact substring deduplication using a prefix-partitioned suffix tree.

1. A sampling pass finds the hot prefixes: those too frequent for their subtree to fit in one task.
2. Each suffix is assigned to a group by its shortest prefix that is not hot. Prefixes therefore vary
   in length, and the groups, each a set of complete subtrees, are roughly equal in size.
3. Each group builds its subtrees in memory. Their deep internal nodes are the repeats.
4. The repeats in each text are merged into maximal spans and removed.

See Mansour et al., "ERa: Efficient Serial and Parallel Suffix Tree Construction for Very Long
Strings" (VLDB 2011). The tree is sparse (see ``suffix_tree``): its leaves total about three times
the corpus size, whereas one leaf per word would multiply the corpus size by the window length.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.llm.batches import (
    SPANS_TYPE,
    WordBatch,
    to_binary_array,
    segment_ids,
    segment_sums,
)
from deskwatch.llm.frames import (
    map_texts,
    materialize,
    spare_name,
    text_key,
    text_udf,
    with_struct_fields,
)
from deskwatch.llm.suffix_tree import MAX_DRAWS, AnchoredSuffixes, find_subtree_repeats
from deskwatch.session import apply_defaults, get_shuffle_partitions

_SEED_WORDS = 8
# Subtrees are hash-partitioned, so groups are balanced only if no subtree exceeds this fraction of a group.
_HOT_PREFIX_FRACTION = 1 / 4
# Sample hits needed to mark a prefix as hot, which estimates its size to within about 20%. A single
# suffix cannot reach this count, so a hot window is guaranteed to be a repeat.
_HOT_PREFIX_SAMPLE_HITS = 2 * MAX_DRAWS
_MAX_HOT_PREFIXES = 2**21
_LEAF_SCHEMA = (
    "key binary, group int, first_word int, n_words int, lead int, stretch binary"
)
_REMOVAL_RESULT_TYPE = (
    f"struct<n_words: long, n_removed: long, repeats: {SPANS_TYPE}, kept_text: string>"
)


def _find_hot_prefixes(
    texts: DataFrame, window: int, seed_words: int, max_bytes: float
) -> np.ndarray:
    """Return the sorted hashes of the prefixes whose leaves exceed roughly ``max_bytes``.

    Scans every text and counts a random sample of the suffixes. The result only affects load
    balancing, never which repeats are found, so it is capped at the hottest prefixes (16 MiB of
    hashes). Beyond that cap, the largest subtrees simply grow.
    """

    def count_sampled_prefixes(batch: pa.Array) -> dict:
        rng = np.random.default_rng(
            [TaskContext.get().partitionId(), len(batch), batch.nbytes]
        )
        prefixes = AnchoredSuffixes(batch, window, seed_words).sample_prefixes(
            _HOT_PREFIX_SAMPLE_HITS / max_bytes, rng
        )
        return dict(
            zip(
                ("prefix", "count"),
                np.unique(prefixes.view(np.int64), return_counts=True),
            )
        )

    sample_counts = map_texts(
        texts.select("text"), count_sampled_prefixes, "prefix long, count long"
    )
    hot_prefixes = (
        sample_counts.groupBy("prefix")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= _HOT_PREFIX_SAMPLE_HITS)
    )
    top_prefixes = hot_prefixes.orderBy(F.desc("count")).limit(_MAX_HOT_PREFIXES)
    return np.sort(top_prefixes.toArrow()["prefix"].to_numpy().view(np.uint64))


def _find_repeated_ranges(
    texts: DataFrame, window: int, group_bytes: int, passes: int
) -> DataFrame:
    """Return ``key`` and the possibly overlapping word ``ranges`` for each distinct text with repeats."""
    spark = apply_defaults(texts.sparkSession)
    seed_words = min(_SEED_WORDS, window - 1)
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    # Average distance between anchors. This estimate is only used to size the groups.
    anchor_spacing = (window - seed_words + 2) / 2
    leaf_bytes = text_bytes * (1 + window / anchor_spacing)
    n_groups = max(math.ceil(leaf_bytes / group_bytes), get_shuffle_partitions(spark))
    hot_prefixes = spark.sparkContext.broadcast(
        _find_hot_prefixes(
            texts, window, seed_words, leaf_bytes / n_groups * _HOT_PREFIX_FRACTION
        )
    )

    def run_pass(pass_index: int) -> DataFrame:
        def build_leaves(batch: pa.Array, keys: pa.Array) -> dict:
            suffixes = AnchoredSuffixes(batch, window, seed_words)
            leaves = pa.record_batch(
                suffixes.leaves(
                    hot_prefixes.value, n_groups, TaskContext.get().partitionId()
                )
            )
            # A salted leaf's group depends on the input partitioning but its pass must not, so use pass 0.
            is_salted = leaves["stretch"].is_null().to_numpy(zero_copy_only=False)
            leaves = leaves.filter(
                np.where(is_salted, 0, leaves["group"].to_numpy() % passes)
                == pass_index
            )
            return {
                "key": keys.take(leaves["text"]),
                **{name: leaves[name] for name in leaves.column_names[1:]},
            }

        def find_group_repeats(leaves: pa.Table) -> pa.Table:
            return find_subtree_repeats(leaves, window, seed_words)

        grouped_leaves = map_texts(texts, build_leaves, _LEAF_SCHEMA).groupBy("group")
        return materialize(
            grouped_leaves.applyInArrow(
                find_group_repeats, "key binary, first_word int, n_words int"
            ),
            "repeats",
        )

    repeats_df = reduce(DataFrame.union, map(run_pass, range(passes)))
    return repeats_df.groupBy("key").agg(
        F.collect_set(F.struct("first_word", "n_words")).alias("ranges")
    )


def _remove_ranges(texts: pa.Array, repeated: pa.ListArray) -> pa.StructArray:
    """Remove the repeated words along with their trailing whitespace."""
    words = WordBatch(texts)
    is_removed = words.inside(repeated)
    text_ids = segment_ids(words.bounds)[is_removed]
    starts = words.starts[is_removed]
    next_starts = np.append(words.starts, len(words.data))[1:]
    ends = np.minimum(next_starts[is_removed], words.text_bounds[text_ids + 1])
    mask_toggles = np.zeros(len(words.data) + 1, bool)
    mask_toggles[starts] = True
    mask_toggles[ends] ^= True
    lengths = np.diff(words.text_bounds) - np.bincount(
        text_ids, ends - starts, len(texts)
    ).astype(np.int64)
    kept_texts = to_binary_array(
        words.data[~np.logical_xor.accumulate(mask_toggles[:-1])], lengths
    ).cast(pa.string())
    fields = [
        words.counts,
        segment_sums(is_removed, words.bounds),
        words.spans(is_removed),
        pc.if_else(texts.is_null(), None, kept_texts),
    ]
    return pa.StructArray.from_arrays(
        fields, ["n_words", "n_removed", "repeats", "kept_text"]
    )


def _with_removal_result(
    docs: DataFrame,
    text: str,
    *,
    window: int = 35,
    group_bytes: int = 2**23,
    passes: int = 2,
) -> tuple[DataFrame, str]:
    """Add a struct column with the removal result, and return the DataFrame and that column's name."""
    if window < 2:
        raise ValueError("a window needs at least two words")
    texts = docs.select(F.col(text).alias("text"), text_key(text).alias("key"))
    key_col, ranges_col, result_col = map(spare_name, ("key", "repeated", "cut"))
    ranges_df = materialize(
        _find_repeated_ranges(texts, window, group_bytes, passes), "ranges"
    ).toDF(key_col, ranges_col)
    joined_df = docs.withColumn(key_col, text_key(text)).join(
        ranges_df, key_col, "left"
    )
    return (
        joined_df.withColumn(
            result_col,
            text_udf(lambda: _remove_ranges, _REMOVAL_RESULT_TYPE)(text, ranges_col),
        ).drop(key_col, ranges_col),
        result_col,
    )


def find_repeats(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``repeats`` (the maximal repeated spans) and ``kept_text``.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it falls in a
    window that also occurs elsewhere in the input, including in the same text. All occurrences are
    removed, and ``kept_text`` is the remaining text with its original formatting. The options are:

    - ``window`` (35): the minimum length of a repeat, in words.
    - ``group_bytes`` (8 MiB): the text size per group of subtrees. A task needs about 15 times that.
    - ``passes`` (2): the number of passes used to build the groups. Each pass rescans the corpus
      but needs only its share of the shuffle space.

    Null, empty and short texts have no windows and are left unchanged. Duplicate rows count as
    repeats of each other. No ID column is required. The input is read several times, so it must be
    deterministic.
    """
    result_df, result_col = _with_removal_result(docs, text, **options)
    return with_struct_fields(result_df, F.col(result_col)).drop(result_col)


def remove_repeats(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, dropping rows that lose every word."""
    result_df, result_col = _with_removal_result(docs, text, **options)
    result = F.col(result_col)
    should_keep = (result["n_removed"] == 0) | (result["n_removed"] < result["n_words"])
    return (
        result_df.where(should_keep)
        .withColumn(text, result["kept_text"])
        .drop(result_col)
    )
