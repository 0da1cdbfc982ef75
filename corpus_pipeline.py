"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate and tokenize.

Every stage takes the session, the previous stage's output, and the data directory. All but the last
preserve the input columns. Rows whose text is null or contains no words are treated as clean: they
pass every stage and produce no token ids. Duplicate rows that contain words are reduced to one, null
ids are allowed, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.llm import bpe
from deskwatch.llm.bpe_model import WordBpe
from deskwatch.llm.corpus import (
    read_table,
    read_severity_labels,
    resolve_tokenizer_file,
)
from deskwatch.llm.decontamination import drop_contaminated
from deskwatch.llm.frames import materialize
from deskwatch.llm.near_duplicates import drop_near_duplicates
from deskwatch.llm.repeats import remove_repeats
from deskwatch.llm.toxicity import drop_toxic, train_severity


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled ``documents`` table, which ``docs`` need not include."""
    return drop_toxic(
        docs,
        train_severity(
            read_table(spark, sf_dir, "documents"), read_severity_labels(spark, sf_dir)
        ),
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using five-word shingles and a 0.8 similarity threshold."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining duplicate 35-word passages, and drop documents that are left empty."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with any item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with SHA-256 digests of the ids and the decoded text."""
    model = WordBpe(resolve_tokenizer_file("word_bpe_49k.json"))
    encoded_df = bpe.encode(docs, model, bpe.build_lexicon(docs, model), digests=True)
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        "ids_sha256",
        "decoded_sha256",
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the work directory."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir), stage_name)
    return docs
