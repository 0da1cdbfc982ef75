"""Toxicity severity scoring, using ordinal regression on words and their stems.

The sparse features are a text's log-scaled length and term counts. A term is a whole word or a short
prefix of one, which lets the model generalize to unseen inflections. Feature selection runs in Spark
over all terms in the labelled texts, the small regression on the selected terms is fitted on the
driver, and scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.llm.batches import ALPHANUMERIC, WordBatch, to_list_array, segment_ids
from deskwatch.llm.frames import (
    limit_arrow_batch_bytes,
    map_texts,
    materialize,
    text_udf,
    with_struct_fields,
)
from deskwatch.llm.ordinal import SparseMatrix, fit_ordinal, grade_probabilities

_STEM_LENGTHS = (4, 5, 6, 7)
# G-test critical value: a term independent of the grade reaches it with p = 0.001 (one degree of freedom).
_MIN_G_STATISTIC = 10.83


def _extract_terms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield one array per term type: each word with a trailing space, then its stems (null if the word is too short)."""
    vocabulary = pc.utf8_lower(vocabulary).cast(pa.string())
    yield pc.binary_join_element_wise(vocabulary, "", " ")
    word_lengths = pc.utf8_length(vocabulary)
    for stem_length in _STEM_LENGTHS:
        yield pc.if_else(
            pc.less(word_lengths, stem_length),
            None,
            pc.utf8_slice_codeunits(vocabulary, 0, stem_length),
        )


def _count_terms(
    text_ids: np.ndarray, word_ids: np.ndarray, word_to_term: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return the text index, term index and count of each (text, term) pair that occurs."""
    term_ids = word_to_term.fill_null(-1).to_numpy()[word_ids]
    matched_indices = np.flatnonzero(term_ids >= 0)
    pairs, counts = np.unique(
        (text_ids[matched_indices] << 32) | term_ids[matched_indices],
        return_counts=True,
    )
    return pairs >> 32, pairs & (2**32 - 1), counts


def _build_feature_matrix(texts: pa.Array, terms: pa.Array) -> SparseMatrix:
    """Build a matrix with one row per text, one column per term and a final column for text length."""
    words = WordBatch(texts, ALPHANUMERIC)
    (vocabulary, word_ids), text_ids = words.distinct(), segment_ids(words.bounds)
    entries = [
        _count_terms(text_ids, word_ids, pc.index_in(word_terms, terms))
        for word_terms in _extract_terms(vocabulary)
    ]
    entries.append(
        (np.arange(len(texts)), np.full(len(texts), len(terms)), words.counts)
    )
    rows, columns, counts = map(np.concatenate, zip(*entries))
    order = np.argsort(rows, kind="stable")
    return SparseMatrix(
        rows[order],
        columns[order],
        np.log1p(counts[order]),
        (len(texts), len(terms) + 1),
    )


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal regression model: a weight per term, one for text length, and thresholds between adjacent ``grades``."""

    terms: list[str]
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray


def _select_terms(
    sample_df: DataFrame, class_sizes: dict[int, int], max_terms: int
) -> list[str]:
    """Select the terms most associated with the grade, using a G-test on document frequencies."""

    def count_doc_frequencies(texts: pa.Array, grades: pa.Array) -> dict:
        words, tables = WordBatch(texts, ALPHANUMERIC), []
        (vocabulary, word_ids), text_ids = words.distinct(), segment_ids(words.bounds)
        for encoded_terms in map(pc.dictionary_encode, _extract_terms(vocabulary)):
            rows, term_ids, _ = _count_terms(text_ids, word_ids, encoded_terms.indices)
            tables.append(
                pa.table(
                    {
                        "term": encoded_terms.dictionary.take(term_ids),
                        "grade": grades.take(rows),
                    }
                )
            )
        batch_counts = (
            pa.concat_tables(tables)
            .group_by(["term", "grade"], use_threads=False)
            .aggregate([([], "count_all")])
        )
        return {
            name: batch_counts[name].combine_chunks()
            for name in ("term", "grade", "count_all")
        }

    partial_counts = map_texts(
        sample_df, count_doc_frequencies, "term string, grade int, count_all long"
    )
    counts_by_grade = (
        F.sum(F.when(F.col("grade") == grade, F.col("count_all")).otherwise(0))
        for grade in class_sizes
    )
    doc_frequencies = partial_counts.groupBy("term").agg(
        F.sum("count_all").alias("all"), F.array(*counts_by_grade).alias("by_grade")
    )

    def g_contribution(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0)

    doc_fraction = F.col("all") / sum(class_sizes.values())
    g_statistic = sum(
        g_contribution(F.col("by_grade")[i], doc_fraction * size)
        + g_contribution(size - F.col("by_grade")[i], (1 - doc_fraction) * size)
        for i, size in enumerate(class_sizes.values())
    )
    top_terms = (
        doc_frequencies.where(g_statistic >= _MIN_G_STATISTIC)
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    return sorted(row["term"] for row in top_terms.collect())


def _sample_labelled_texts(
    texts: DataFrame, labels_df: DataFrame, most_rows: int
) -> DataFrame:
    """Return ``text`` and ``grade`` for up to ``most_rows`` labelled IDs, sampled by hash."""
    sampled_labels = (
        labels_df.groupBy("id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(most_rows)
    )
    texts_by_id = (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "grade")
        .agg(F.min("text").alias("text"))
    )
    return materialize(
        texts_by_id.groupBy("text").agg(F.max("grade").alias("grade")), "labelled"
    )


def train_severity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    text: str = "text",
    doc_id: str = "doc_id",
    grade: str = "grade",
    most_rows: int = 20_000,
    max_terms: int = 2048,
    penalty: float = 0.3,
) -> SeverityModel:
    """Fit a model to the integer grades in ``labels``, where 0 is harmless and higher is more severe.

    Training uses the full texts of at most ``most_rows`` labelled documents and their ``max_terms``
    most informative terms; these two limits bound the data collected to the driver. ``penalty`` is
    the L1 regularization strength, which zeroes out terms that merely co-occur with toxic ones.

    Rows with a null ID, a null grade, or null or empty text are ignored. An ID or text with multiple
    labels counts once, with its highest grade. With fewer than two distinct grades, the model always
    predicts the only grade seen, or 0 if there is none.
    """
    labels_df = (
        labels.select(doc_id, F.col(grade).cast("int")).toDF("id", "grade").dropna()
    )
    sample_df = _sample_labelled_texts(
        docs.select(doc_id, text).toDF("id", "text").where("text != ''"),
        labels_df,
        most_rows,
    )
    class_sizes = dict(sorted(sample_df.groupBy("grade").count().collect()))
    if len(class_sizes) < 2:
        return SeverityModel(
            [], np.zeros(1), np.zeros(0), np.array(list(class_sizes) or [0])
        )
    terms = _select_terms(sample_df, class_sizes, max_terms)

    def featurize(texts: pa.Array, grades: pa.Array, sort_keys: pa.Array) -> dict:
        matrix = _build_feature_matrix(texts, pa.array(terms, pa.string()))
        row_offsets = np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
        columns = matrix.columns.astype(np.int32)
        values = matrix.values.astype(np.float32)
        return {
            "order": sort_keys,
            "grade": grades,
            "columns": to_list_array(columns, row_offsets),
            "values": to_list_array(values, row_offsets),
        }

    schema = "order long, grade int, columns array<int>, values array<float>"
    feature_table = (
        map_texts(
            sample_df.select("text", "grade", F.xxhash64("text")), featurize, schema
        )
        .toArrow()
        .sort_by("order")
    )
    columns, values = (
        pc.list_flatten(feature_table[name]).to_numpy()
        for name in ("columns", "values")
    )
    row_indices = pc.list_parent_indices(feature_table["columns"]).to_numpy()
    matrix = SparseMatrix(
        row_indices, columns, values, (len(feature_table), len(terms) + 1)
    )
    grades, ranks = np.unique(feature_table["grade"].to_numpy(), return_inverse=True)
    return SeverityModel(terms, *fit_ordinal(matrix, ranks, penalty), grades)


def _score_column(text: str, model: SeverityModel, reject_from: int) -> Column:
    def score_batch(texts: pa.Array) -> pa.StructArray:
        features = _build_feature_matrix(texts, pa.array(model.terms, pa.string()))
        probabilities = grade_probabilities(
            features.times(model.weights), model.thresholds
        )
        probabilities[features.values[features.columns == len(model.terms)] == 0] = 0
        toxic_probability = probabilities @ (model.grades >= reject_from)
        fields = {
            "severity": probabilities @ model.grades,
            "toxic_chance": toxic_probability,
            "toxic": toxic_probability > 0.5,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return text_udf(
        lambda: score_batch,
        "struct<severity: double, toxic_chance: double, toxic: boolean>",
    )(text)


def score_toxicity(
    docs: DataFrame, model: SeverityModel, text: str = "text", reject_from: int = 1
) -> DataFrame:
    """Add ``severity`` (the expected grade), ``toxic_chance`` (the probability of grade >= ``reject_from``) and ``toxic``.

    A text is ``toxic`` if that probability exceeds 0.5. A text that is null or has no words gets
    severity 0 and is not toxic. Duplicate rows are scored independently.
    """
    return with_struct_fields(docs, _score_column(text, model, reject_from))


def drop_toxic(
    docs: DataFrame, model: SeverityModel, text: str = "text", reject_from: int = 1
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` flags as toxic, leaving the rest unchanged."""
    return limit_arrow_batch_bytes(docs).where(
        ~_score_column(text, model, reject_from)["toxic"]
    )
