"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Texts are normalised to lowercase words delimited by single spaces, so matching ignores punctuation
and formatting. The automaton contains every word n-gram of every benchmark item. Each document is
scanned once per automaton, without a shuffle, and matches are mapped back to the original text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.llm.batches import (
    ALPHANUMERIC,
    SPANS_TYPE,
    WordBatch,
    lengths_to_offsets,
    segment_ids,
)
from deskwatch.llm.frames import (
    limit_arrow_batch_bytes,
    materialize,
    spare_name,
    text_udf,
    with_struct_fields,
)

_CONTAMINATION_TYPE = (
    f"struct<n_words: long, n_hit: long, items: array<string>, spans: {SPANS_TYPE}>"
)


def _normalise_words(words: WordBatch) -> tuple[str, np.ndarray]:
    """Return the words as a lowercase, space-delimited string (one character per byte) and the space offsets."""
    space_offsets = lengths_to_offsets(words.ends - words.starts + 1)
    buffer = np.full(space_offsets[-1] + 1, ord(" "), np.uint8)
    is_letter = np.ones(len(buffer), bool)
    is_letter[space_offsets] = False
    buffer[is_letter] = words.letters()
    return buffer.tobytes().lower().decode("latin-1"), space_offsets


class _BenchmarkMatcher:
    """Aho-Corasick matcher over benchmark n-grams that tracks each pattern's word count and item ids."""

    def __init__(self, benchmark: Broadcast, window: int):
        item_ids = benchmark.value["item"]
        texts = benchmark.value["text"]
        words = WordBatch(pa.array(texts, pa.string()), ALPHANUMERIC)
        normalised, space_offsets = _normalise_words(words)
        patterns: dict[str, set[str | None]] = {}
        for item_id, start, count in zip(item_ids, words.bounds, words.counts):
            ngram_size = min(window, count)
            for i in range(start, start + count - ngram_size + 1) if count else ():
                patterns.setdefault(
                    normalised[space_offsets[i] : space_offsets[i + ngram_size] + 1],
                    set(),
                ).add(item_id)
        self._items = [ids - {None} for ids in patterns.values()]
        self._widths = np.array(
            [pattern.count(" ") - 1 for pattern in patterns], np.int64
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(patterns):
            self._automaton.add_word(pattern, pattern_id)
        self._automaton.make_automaton()

    def _matches(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, pattern id and first word index of every match."""
        normalised, space_offsets = _normalise_words(words)
        ends, pattern_ids = np.fromiter(
            self._automaton.iter(normalised) if self._items else (), (np.int64, 2)
        ).T
        first_words = np.searchsorted(space_offsets, ends) - self._widths[pattern_ids]
        text_idx = np.searchsorted(words.bounds, first_words, "right") - 1
        within_text = (
            first_words + self._widths[pattern_ids] <= words.bounds[text_idx + 1]
        )
        return text_idx[within_text], pattern_ids[within_text], first_words[within_text]

    def __call__(
        self, texts: pa.Array, previous_result: pa.StructArray | None = None
    ) -> pa.StructArray:
        words = WordBatch(texts, ALPHANUMERIC)
        text_idx, pattern_ids, first_words = self._matches(words)
        is_hit = words.covered(first_words, first_words + self._widths[pattern_ids])
        matched_items = [set() for _ in range(len(texts))]
        if previous_result is not None:
            matched_items = list(map(set, previous_result.field("items").to_pylist()))
            is_hit |= words.inside(previous_result.field("spans"))
        for row, pattern_id in set(zip(text_idx.tolist(), pattern_ids.tolist())):
            matched_items[row] |= self._items[pattern_id]
        n_hit = np.bincount(segment_ids(words.bounds)[is_hit], minlength=len(texts))
        sorted_items = pa.array(list(map(sorted, matched_items)), pa.list_(pa.string()))
        fields = {
            "n_words": words.counts,
            "n_hit": n_hit,
            "items": sorted_items,
            "spans": words.spans(is_hit),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _scan(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    text: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    automaton_bytes: int = 2**19,
) -> tuple[DataFrame, str]:
    """Add a struct column of match results to ``docs``, and return the DataFrame and that column's name."""
    items = benchmark.select(
        F.col(item_id).cast("string").alias("item"),
        F.explode(F.array(*item_texts)).alias("text"),
    )
    items = items.where(F.col("text") != "").distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0]
    num_shards = math.ceil((total_bytes or 1) / automaton_bytes)
    result_col = spare_name("found")
    sc = limit_arrow_batch_bytes(docs).sparkSession.sparkContext
    for shard in range(num_shards):
        shard_items = items.where(
            F.pmod(F.xxhash64("item", "text"), F.lit(num_shards)) == shard
        )
        broadcast_items = sc.broadcast(shard_items.toArrow().to_pydict())
        match_udf = text_udf(
            partial(_BenchmarkMatcher, broadcast_items, window), _CONTAMINATION_TYPE
        )
        if shard:
            # Materialize between scans so that no task holds two automata in memory.
            docs = materialize(docs, "scanned").withColumn(
                result_col, match_udf(text, result_col)
            )
        else:
            docs = docs.withColumn(result_col, match_udf(text))
    return docs, result_col


def find_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words covered by a benchmark match), ``items`` and ``spans`` columns.

    ``items`` contains the ids of the matched benchmark items, sorted as strings, and ``spans`` contains
    the matched ranges as offsets into the original text. Words are runs of ASCII letters, digits and
    non-ASCII characters; only A to Z are lowercased. Supported options:

    - ``window`` (10): the number of consecutive words that must match. Shorter items must match in full.
    - ``text``, ``item_id`` and ``item_texts``: the input column names. Pass both a question and an
      answer column in ``item_texts`` to match either.
    - ``automaton_bytes`` (512 KiB): the amount of benchmark text per automaton. Each task uses about
      400 times this much memory. Larger benchmarks are sharded, with one scan per shard and the same result.

    Null and empty texts have no words, and items without words match nothing. Items with a null id
    are matched but omitted from ``items``. Benchmark items are deduplicated; duplicate documents are
    scanned independently.
    """
    scanned_df, result_col = _scan(docs, benchmark, **options)
    return with_struct_fields(scanned_df, F.col(result_col)).drop(result_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds a match, leaving the rest unchanged."""
    scanned_df, result_col = _scan(docs, benchmark, **options)
    return scanned_df.where(F.col(result_col)["n_hit"] == 0).drop(result_col)
