"""End-to-end pipeline tests on a synthetic corpus with known cases for each stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from deskwatch.llm.corpus import resolve_tokenizer_file
from tests.build import create_df
from tests.compare import assert_same_rows
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    replace_random_words,
    random_text,
)

QUESTION = random_text("question", 20)
PASSAGE = random_text("passage", 60)
CLEAN_DOCS = [(n, random_text(n, 100)) for n in range(100)] + [
    (100, None),
    (101, ""),
    (None, random_text("long", 30_000)),
]
# "Snarlish" is a made-up placeholder for a toxic word.
TOXIC_DOCS = [
    (n, f"{random_text(n, 50)} snarlish, snarlish! {random_text(-n - 0.5, 50)}")
    for n in range(200, 240)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (300, CLEAN_DOCS[1][1]),
    (301, replace_random_words(CLEAN_DOCS[2][1], 0, 1)),
]
SHARED_PASSAGE_DOCS = [
    (n, f"{random_text(n, 80)}\n{PASSAGE}\nend{n}") for n in (400, 401)
] + [(402, PASSAGE)]
TRIMMED_DOCS = [(n, f"{random_text(n, 80)}\nend{n}") for n in (400, 401)]
CONTAMINATED_DOCS = [(500, f"{random_text(500, 80)} {QUESTION.title()}?")]


def write_folder(spark, folder, rows):
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in rows],
    )
    docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own"))).write.parquet(
        f"{folder}/documents.parquet"
    )
    labelled_ids = [*range(0, 100, 2), *range(200, 240, 2)]
    labels = pa.table(
        {"doc_id": labelled_ids, "toxic": [int(n >= 200) for n in labelled_ids]}
    )
    pq.write_table(labels, folder / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), folder / "benchmark.parquet"
    )
    return str(folder)


@pytest.fixture
def planted(spark, tmp_path):
    return write_folder(
        spark,
        tmp_path,
        CLEAN_DOCS
        + TOXIC_DOCS
        + DUPLICATE_DOCS
        + SHARED_PASSAGE_DOCS
        + CONTAMINATED_DOCS,
    )


def test_each_stage_removes_only_its_target_cases(spark, planted):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    input_dtypes = docs.dtypes
    expected_by_stage = [
        CLEAN_DOCS + DUPLICATE_DOCS + SHARED_PASSAGE_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS + SHARED_PASSAGE_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS + TRIMMED_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS + TRIMMED_DOCS,
    ]
    for (name, run_stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        run_stage(spark, docs, planted).write.parquet(f"{planted}/{name}")
        docs = spark.read.parquet(f"{planted}/{name}")
        assert docs.dtypes == input_dtypes
        assert_same_rows(docs.select("doc_id", "text"), expected)
    assert docs.where(F.length("text") != F.col("n_chars")).isEmpty()


def test_filters_toxic_documents_from_unlabelled_batch(spark, planted):
    unlabelled_df = spark.read.parquet(f"{planted}/documents.parquet").where(
        "doc_id IN (1, 3, 201, 203)"
    )
    assert_same_rows(
        corpus_pipeline.filter_toxic(spark, unlabelled_df, planted).select("doc_id"),
        [(1,), (3,)],
    )


def test_run_returns_token_ids_of_retained_documents(spark, planted):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file("word_bpe_49k.json")))
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in CLEAN_DOCS + TRIMMED_DOCS
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, planted).select("doc_id", "token_ids"), expected
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path, [])).isEmpty()
