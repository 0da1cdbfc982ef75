"""Tests that chunked token counts match the tokenizer libraries' counts for the full text."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from deskwatch.llm.corpus import resolve_tokenizer_file
from deskwatch.llm.token_counts import count_tokens
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    random_text,
)

chance = random.Random(0)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *("".join(chance.choices("the ing  \n▁é語😀.,0'", k=200)) for _ in range(30)),
    random_text(1, 60_000),
    random_text(2, 5_000).replace(" ", ""),
    " " * 5_000,
]


@pytest.mark.parametrize("piece_chars", [1, 7, 2048])
def test_sentencepiece_counts_are_independent_of_chunk_size(spark, piece_chars):
    path = resolve_tokenizer_file("piece_bpe_32k.model")
    tokenizer = SentencePieceProcessor(model_file=str(path))
    counts_df = count_tokens(
        create_documents_df(spark, TEXTS), path, piece_chars=piece_chars
    )
    assert collect_by_id(counts_df, "n_tokens") == [
        len(tokenizer.encode(text or "")) for text in TEXTS
    ]


@pytest.mark.parametrize("piece_chars", [1, 2048])
def test_byte_level_counts_are_independent_of_chunk_size(spark, piece_chars):
    path = resolve_tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(str(path))
    counts_df = count_tokens(
        create_documents_df(spark, TEXTS), path, piece_chars=piece_chars
    )
    assert collect_by_id(counts_df, "n_tokens") == [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in TEXTS
    ]


def test_rejects_tokenizer_without_known_safe_boundaries(spark):
    with pytest.raises(ValueError, match="safe boundaries"):
        count_tokens(
            create_documents_df(spark, []), resolve_tokenizer_file("word_bpe_49k.json")
        )
