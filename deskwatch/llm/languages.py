"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters use the same size and hash functions
and are stored interleaved: slot i holds bit i of every filter. A single n-gram lookup therefore
returns a bitmask of all languages that contain it, and summing each bit over a text gives the hit
count per language. Fuller filters produce more false positives, so the counts are corrected for
the false positive rate before the highest-scoring language is selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.llm.batches import (
    WordBatch,
    lengths_to_offsets,
    byte_class,
    distinct,
    extend_hashes,
    segment_ids,
    segment_sums,
)
from deskwatch.llm.frames import map_texts, materialize, text_udf, with_struct_fields

UNDETERMINED = "und"

_LETTER_BYTES = byte_class(rb"[A-Za-z\x80-\xFF]")
_SHORTEST_GRAM, _LONGEST_GRAM = 2, 4
_NUM_PROBES = 3
_MAX_LANGUAGES = 512


def _hash_word_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and word index of every n-gram in the lowercased, space-padded words."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"[^\p{L}\p{M}]+", " "
    )
    offsets = lengths_to_offsets(pc.utf8_length(normalized).to_numpy() + 2)
    padded = f" {'  '.join(normalized.to_numpy(zero_copy_only=False))} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)[: offsets[-1]]
    word_ids = segment_ids(offsets)
    hashes = np.ones(len(code_points), np.uint64)
    ngram_hashes = []
    ngram_word_ids = []
    for shift in range(_LONGEST_GRAM):
        hashes = extend_hashes(hashes[: len(code_points[shift:])], code_points[shift:])
        if shift + 1 >= _SHORTEST_GRAM:
            within_word = word_ids[: len(hashes)] == word_ids[shift:]
            ngram_hashes.append(hashes[within_word])
            ngram_word_ids.append(word_ids[shift:][within_word])
    return np.concatenate(ngram_hashes), np.concatenate(ngram_word_ids)


def _probe_slots(ngram_hashes: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield the slot indices for each probe, using double hashing. ``size`` must be a power of two."""
    slot = (ngram_hashes >> np.uint64(36)).view(np.int64)
    stride = (ngram_hashes >> np.uint64(12)).view(np.int64) | 1
    for probe in range(_NUM_PROBES):
        yield (slot + probe * stride) & (size - 1)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language, with the most common language first.

    ``slices[i]`` holds bit i of every language's filter, packed into bytes.
    """

    languages: list[str]
    slices: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(cls, profiles: dict[str, np.ndarray], bits_per_gram: int) -> LanguageFilters:
        """Build the filters from each language's n-gram hashes, sized for the largest profile."""
        size = (
            1
            << (
                bits_per_gram * max(map(len, profiles.values()), default=0)
            ).bit_length()
        )
        slices = np.zeros((size, (len(profiles) + 7) // 8), np.uint8)
        fp_rates = []
        for lang_index, ngram_hashes in enumerate(profiles.values()):
            byte_plane = slices[:, lang_index // 8]
            bit = 1 << lang_index % 8
            for slots in _probe_slots(ngram_hashes, size):
                byte_plane[slots] |= bit
            fp_rates.append((np.count_nonzero(byte_plane & bit) / size) ** _NUM_PROBES)
        return cls(list(profiles), slices, np.array(fp_rates))

    def masks(self, ngram_hashes: np.ndarray) -> np.ndarray:
        """Return, for each n-gram, a packed bitmask of the languages whose filters contain it."""
        return np.bitwise_and.reduce(
            [
                self.slices.take(slots, axis=0)
                for slots in _probe_slots(ngram_hashes, len(self.slices))
            ]
        )

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams in each language, corrected for false positives."""
        words = WordBatch(texts, _LETTER_BYTES)
        vocabulary, indices = words.distinct()
        ngram_hashes, word_ids = _hash_word_ngrams(vocabulary)
        masks = self.masks(ngram_hashes)

        def count_per_text(ngram_word_ids: np.ndarray) -> np.ndarray:
            return segment_sums(
                np.bincount(ngram_word_ids, minlength=len(vocabulary))[indices],
                words.bounds,
            )

        hits = [
            count_per_text(word_ids[masks[:, i // 8] & (1 << i % 8) > 0])
            for i in range(len(self.languages))
        ]
        hit_rates = (
            np.column_stack(hits) / np.maximum(count_per_text(word_ids), 1)[:, None]
        )
        return (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)


def _count_ngrams(texts: pa.Array, languages: pa.Array) -> dict:
    columns = {"language": [], "gram": [], "count": []}
    for language in languages.unique():
        vocabulary, indices = WordBatch(
            texts.filter(pc.equal(languages, language)), _LETTER_BYTES
        ).distinct()
        ngram_hashes, word_ids = _hash_word_ngrams(vocabulary)
        ngram_hashes, ngram_ids = distinct(pa.array(ngram_hashes.view(np.int64)))
        columns["language"].append(pa.repeat(language, len(ngram_hashes)))
        columns["gram"].append(ngram_hashes)
        columns["count"].append(
            pa.array(
                np.bincount(ngram_ids, np.bincount(indices)[word_ids]).astype(np.int64)
            )
        )
    return {name: pa.concat_arrays(chunks) for name, chunks in columns.items()}


def train_language_filters(
    docs: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    min_frequency: float = 1e-5,
    min_frequency_ratio: float = 0.25,
    bits_per_gram: int = 8,
) -> LanguageFilters:
    """Count the n-grams in all labelled rows and build a Bloom filter for each language.

    An n-gram is added to a language's filter if its relative frequency in that language is at least:

    - ``min_frequency``, which bounds the filter size; and
    - ``min_frequency_ratio`` times its highest relative frequency in any language, which excludes
      n-grams from quotations and mislabelled rows.

    Rows with a null language or no letters are ignored. Duplicate rows are counted separately.
    """
    labelled_df = docs.select(
        F.col(text).alias("text"), F.col(language).cast("string").alias("language")
    )
    labelled_df = labelled_df.where(
        F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts_df = map_texts(
        labelled_df, _count_ngrams, "language string, gram long, count long"
    )
    counts_df = materialize(
        counts_df.groupBy("language", "gram").agg(F.sum("count").alias("count")),
        "grams",
    )
    totals = dict(counts_df.groupBy("language").sum("count").take(_MAX_LANGUAGES + 1))
    if len(totals) > _MAX_LANGUAGES:
        raise ValueError(
            f"the column {language} holds more than {_MAX_LANGUAGES} languages"
        )
    if not totals:
        return LanguageFilters.of({UNDETERMINED: np.zeros(0, np.uint64)}, bits_per_gram)

    language_total = F.map_from_arrays(
        F.lit(list(totals)), F.lit(list(totals.values()))
    )[F.col("language")]
    frequent_df = counts_df.withColumn("share", F.col("count") / language_total).where(
        F.col("share") >= min_frequency
    )
    frequent_df = frequent_df.withColumn(
        "greatest", F.max("share").over(Window.partitionBy("gram"))
    )
    selected_ngrams = (
        frequent_df.where(F.col("share") >= min_frequency_ratio * F.col("greatest"))
        .select("language", "gram")
        .toArrow()
    )
    profiles = {
        name: selected_ngrams.filter(pc.field("language") == name)["gram"]
        .to_numpy()
        .view(np.uint64)
        for name in sorted(totals, key=lambda name: (-totals[name], name))
    }
    return LanguageFilters.of(profiles, bits_per_gram)


def identify_languages(
    docs: DataFrame, filters: LanguageFilters, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the full text's n-grams found in that language.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if there was no
    training data. Ties go to the language with more training text. Duplicate rows are scored separately.
    """

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        scores = np.clip(filters.shares(texts), 0, 1)
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        predictions = pa.array(filters.languages).take(scores.argmax(axis=1))
        fields = [
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pc.if_else(has_letter, scores.max(axis=1), 0.0),
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    return with_struct_fields(
        docs,
        text_udf(lambda: predict_batch, "struct<lang_pred: string, score: double>")(
            text
        ),
    )
