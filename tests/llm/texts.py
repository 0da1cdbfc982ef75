"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.build import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Output and intermediate column names used by the operators, plus one name that requires quoting.
CONFLICTING_COLUMNS = (
    "anchors component_id count draw first found fraction grade group id items kept kept_text key language lang_pred "
    "n_hit n_tokens n_words node rank result score severity shard site size slot token_ids toxic value word a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "  Leading and trailing  \n",
    "It's 3.14, isn't it?! They'RE ''sure'' -- we'll see's",
    "ΟΔΟΣ İstanbul ǅ STRAẞE é ́alone Å Привет, МИР — “quoted”",
    "no\xa0break em\x85next\x1cfile　wide​zero﻿mark",
    "日本語のテキスト 한국어 한 😀👍🏽 ½ ² ٣",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    "▁marked ▁▁ words ▁ and     many                      spaces ",
    "nul\x00inside \x7f �",
]


def random_text(
    seed: int | str,
    n_words: int,
    syllables: str = "ba co di fu ga he ki lo mu ne pa ri so tu vé",
) -> str:
    """Generate words of one to four random syllables, so that two texts rarely share a word trigram."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int | str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of ``texts``, using each list index as the ``doc_id``."""
    return create_df(
        spark, "doc_id long, text string", list(enumerate(texts))
    ).repartition(3, "doc_id")


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> list:
    """Collect ``columns`` sorted by ``key``, as scalars for a single column or tuples for several."""
    rows = df.toArrow().sort_by(key).select(columns).to_pylist()
    return [
        tuple(row.values()) if len(columns) > 1 else row[columns[0]] for row in rows
    ]
