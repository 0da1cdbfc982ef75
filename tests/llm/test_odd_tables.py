"""Test every operator on an empty table and on a table with nulls, duplicate rows and conflicting column names."""

import pytest
from pyspark.sql import functions as F

from deskwatch.llm import bpe
from deskwatch.llm.bpe_model import WordBpe
from deskwatch.llm.corpus import resolve_tokenizer_file
from deskwatch.llm.decontamination import find_contamination
from deskwatch.llm.languages import identify_languages, train_language_filters
from deskwatch.llm.near_duplicates import find_near_duplicates
from deskwatch.llm.repeats import find_repeats
from deskwatch.llm.sharding import assign_shards
from deskwatch.llm.site_templates import extract_main_text
from deskwatch.llm.syncmers import fingerprint
from deskwatch.llm.token_counts import count_tokens
from deskwatch.llm.toxicity import score_toxicity, train_severity
from tests.build import create_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
)


def encoded(docs):
    model = WordBpe(resolve_tokenizer_file("word_bpe_49k.json"))
    return bpe.encode(docs, model, bpe.build_lexicon(docs, model))


OPERATORS = {
    "toxicity": lambda docs: score_toxicity(
        docs, train_severity(docs, docs.withColumn("grade", F.col("doc_id") % 2))
    ),
    "token_counts": lambda docs: count_tokens(
        docs, resolve_tokenizer_file("piece_bpe_32k.model")
    ),
    "main_text": lambda docs: extract_main_text(docs, html="text", url="source"),
    "languages": lambda docs: identify_languages(docs, train_language_filters(docs)),
    "contamination": lambda docs: find_contamination(docs, docs, item_id="doc_id"),
    "shards": lambda docs: assign_shards(docs, 3, identity=["doc_id", "text"]),
    "near_duplicates": find_near_duplicates,
    "encoding": encoded,
    "repeats": find_repeats,
    "fingerprints": fingerprint,
}


@pytest.fixture(scope="module")
def on_empty_tables(spark, all_at_once):
    def check_operator(name):
        assert OPERATORS[name](create_df(spark, DOCUMENTS_SCHEMA, [])).isEmpty()
        assert (
            len(collect_rows(OPERATORS[name](create_df(spark, DOCUMENTS_SCHEMA, [{}]))))
            == 1
        )

    return all_at_once(test_an_empty_table_and_a_single_row_of_nulls, check_operator)


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_and_a_single_row_of_nulls(on_empty_tables, name):
    on_empty_tables[name].result()


@pytest.fixture(scope="module")
def on_odd_tables(spark, all_at_once):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 50)]
    rows = [
        (i % 5 or None, text, "aab"[i % 3], f"//host{i % 2}/", None)
        for i, text in enumerate(texts)
    ] * 2 + [{}]
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows)

    def check_operator(name):
        baseline_df = OPERATORS[name](docs)
        with_conflicts = OPERATORS[name](
            docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own")))
        ).toArrow()
        assert (
            len(with_conflicts) == len(rows)
            and len(set(with_conflicts.column_names)) == with_conflicts.num_columns
        )
        assert_same_rows(with_conflicts.select(baseline_df.columns), baseline_df)
        if "text" in baseline_df.columns:
            assert all(
                with_conflicts[column].unique().to_pylist() == ["own"]
                for column in set(CONFLICTING_COLUMNS) - set(baseline_df.columns)
            )

    return all_at_once(
        test_every_row_comes_back_and_other_columns_change_nothing, check_operator
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_comes_back_and_other_columns_change_nothing(on_odd_tables, name):
    on_odd_tables[name].result()
