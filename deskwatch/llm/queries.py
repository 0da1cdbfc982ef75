"""Queries that run each corpus operator over a full table in a data directory, returning one row per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.llm import bpe
from deskwatch.llm.bpe_model import WordBpe
from deskwatch.llm.corpus import (
    read_table,
    read_severity_labels,
    resolve_tokenizer_file,
)
from deskwatch.llm.decontamination import find_contamination
from deskwatch.llm.languages import identify_languages, train_language_filters
from deskwatch.llm.near_duplicates import find_near_duplicates
from deskwatch.llm.repeats import find_repeats
from deskwatch.llm.sharding import assign_shards
from deskwatch.llm.site_templates import extract_main_text
from deskwatch.llm.token_counts import count_tokens
from deskwatch.llm.toxicity import score_toxicity, train_severity

CONTEXT_TOKENS = 4096
NUM_SHARDS = 8


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity and flag toxic ones, using a model trained on ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    model = train_severity(docs, read_severity_labels(spark, data_dir))
    return score_toxicity(docs, model).select(
        "doc_id", "severity", "toxic_chance", "toxic"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a 4,096-token context window."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_file("piece_bpe_32k.model"),
    )
    n_bytes = F.octet_length(_text_or_empty()).cast("long")
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return counts_df.select(
        "doc_id", n_bytes.alias("n_bytes"), "n_tokens", over_limit.alias("over_limit")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing its site's template."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long")
    return extracted_df.select(
        "page_id", "url", "text", n_chars.alias("n_chars"), "n_template_blocks"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using filters trained on an 80% split.

    Rows with a null id belong to neither the training set nor the held-out set.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions_df = identify_languages(
        docs, train_language_filters(docs.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        F.coalesce(is_held_out, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams from ``benchmark``, and count and hash the matched items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards with equal row counts, stratified by source."""
    size = (F.octet_length(_text_or_empty()).cast("long") + 1).alias("size")
    checksum = F.crc32(_text_or_empty()).alias("text_crc32")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", size, checksum
    )
    assigned_df = assign_shards(docs, NUM_SHARDS, identity=("doc_id", "text_crc32"))
    law_col = F.lit("rows").alias("law")
    grown_shard_col = F.lit(None).cast("int").alias("grown_shard")
    return assigned_df.select(
        "doc_id",
        "size",
        "text_crc32",
        law_col,
        "shard",
        "slot",
        grown_shard_col,
        "source",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using three-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages of 35 words or more, and hash the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\t-\r]\s*| \s+", " ")
    )
    repeats_df = find_repeats(read_table(spark, data_dir, "documents"))
    return repeats_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning the token count and hashes of the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    model = WordBpe(resolve_tokenizer_file("word_bpe_49k.json"))
    encoded_df = bpe.encode(docs, model, bpe.build_lexicon(docs, model), digests=True)
    return encoded_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
