"""Tests for the queries on the sample corpus, checked against reference SQL, tokenizer libraries and held-out labels."""

import hashlib
import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from deskwatch.llm import queries
from deskwatch.llm.corpus import (
    read_table,
    read_severity_labels,
    resolve_tokenizer_file,
)
from deskwatch.llm.toxicity import score_toxicity, train_severity
from deskwatch.plans.duckdb_sql import load_duckdb_sql
from tests.compare import assert_same_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def docs(folder):
    return pq.read_table(f"{folder}/documents.parquet").to_pylist()


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.near_duplicate_classes,
        queries.repeated_passages,
    ],
)
def test_query_matches_reference_sql(spark, folder, query):
    result = query(spark, folder)
    expected = run_sql(load_duckdb_sql(query), folder, ["documents", "benchmark"])
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def test_token_counts_match_sentencepiece(spark, folder, docs):
    model = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_file("piece_bpe_32k.model"))
    )
    counts = (len(model.encode(doc["text"])) for doc in docs)
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), count, count > 4096)
        for doc, count in zip(docs, counts)
    ]
    assert_same_rows(queries.token_counts(spark, folder), expected)


def test_token_round_trip_matches_reference_tokenizer(spark, folder, docs):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file("word_bpe_49k.json")))
    expected = []
    for doc in docs:
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                sha256(np.array(ids, "<u4")),
                sha256(decoded.encode()),
            )
        )
    assert_same_rows(queries.token_round_trip(spark, folder), expected)


def test_page_texts_match_article_blocks(spark, folder):
    expected = []
    for page in pq.read_table(f"{folder}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(
        queries.page_texts(spark, folder).drop("n_template_blocks"), expected
    )


def test_language_accuracy_on_held_out_documents(spark, folder, docs):
    expected = {
        doc["doc_id"]: doc["lang"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0
    }
    predicted = dict(
        collect_rows(
            queries.document_languages(spark, folder)
            .where("held_out")
            .select("doc_id", "lang_pred")
        )
    )
    assert predicted.keys() == expected.keys()
    assert len(predicted.items() & expected.items()) >= 0.98 * len(expected)


def test_shards_are_stratified_by_source(spark, folder, docs):
    assignments = queries.shard_assignment(spark, folder).toArrow()
    texts = {doc["doc_id"]: doc["text"].encode() for doc in docs}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        assignments.select(["doc_id", "size", "text_crc32", "law", "grown_shard"]),
        expected,
    )
    row_counts = Counter(collect_rows(assignments.select(["source", "shard"])))
    for source, size in Counter(doc["source"] for doc in docs).items():
        assert all(
            abs(row_counts[source, shard] - size / queries.NUM_SHARDS) < 2
            for shard in range(queries.NUM_SHARDS)
        )


def test_toxicity_scores_agree_with_labels(spark, folder, docs):
    scores = dict(
        collect_rows(queries.toxicity_scores(spark, folder).select("doc_id", "toxic"))
    )
    labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    assert len(scores) == len(docs)
    assert sum(
        scores[label["doc_id"]] == label["toxic"] for label in labels
    ) >= 0.97 * len(labels)


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.1")
    docs = read_table(spark, data_dir, "documents")
    labels = read_severity_labels(spark, data_dir)
    model = train_severity(docs, labels.where("doc_id % 5 != 0"))
    held_out_df = score_toxicity(
        docs.join(labels.where("doc_id % 5 = 0"), "doc_id"), model
    )
    confusion = Counter(collect_rows(held_out_df.select("grade", "toxic")))
    assert (
        confusion[1, True] > 8 * confusion[1, False]
        and confusion[0, False] > 100 * confusion[0, True]
    )
