"""Tests for the BPE lexicon, merges and encode/decode round trip, with the tokenizers library as reference."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deskwatch.llm import bpe
from deskwatch.llm.bpe_model import WordBpe
from deskwatch.llm.corpus import resolve_tokenizer_file
from deskwatch.llm.lexicon import Lexicon, compile_lexicon
from tests.build import create_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    random_text,
    split_words,
)

LONG_WORDS = [random_text(2, 3_000).replace(" ", ""), "a" * 999 + " " + "!" * 70]
TEXTS = [
    *EDGE_CASE_TEXTS,
    random_text(1, 400_000),
    *LONG_WORDS,
    *[random_text(3, 50)] * 2,
]


@pytest.fixture(scope="module")
def model():
    return WordBpe(resolve_tokenizer_file("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_tokenizer_file("word_bpe_49k.json")))


def bpe_encode(model, text):
    return (
        model.merge(model.split(pa.array(split_words(text), pa.string())).flatten())
        .flatten()
        .to_pylist()
    )


def build_lexicon(tmp_path, entries):
    (tmp_path / "lexicon").write_bytes(compile_lexicon(entries))
    return Lexicon(str(tmp_path / "lexicon"))


def test_lexicon_lookup_returns_only_exact_matches(tmp_path):
    lexicon = build_lexicon(
        tmp_path,
        {b"a": (1,), b"ab": (2,), b"abc": (2, 3), "é".encode(): (4, 5, 6), b"\0": (0,)},
    )
    ids, counts = lexicon.look_up(
        pa.array(["abc", "b", "a", "abcd", "é", "", "ab", "\0"])
    )
    assert (ids.tolist(), counts.tolist()) == (
        [2, 3, 1, 4, 5, 6, 2, 0],
        [2, 0, 1, 0, 3, 0, 1, 1],
    )


def test_common_suffixes_share_states(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"jump": 3}
    suffixes = {b"ing": 10, b"ed": 11}
    entries = {
        stem + suffix: (stem_id, suffix_id)
        for stem, stem_id in stems.items()
        for suffix, suffix_id in suffixes.items()
    }
    # Expected arcs: 3 initial letters, 6 for "alk" and "ump", 5 for "ing" and "ed", and 1 end-of-word marker.
    assert build_lexicon(tmp_path, entries).n_arcs == 3 + 6 + 5 + 1


@settings(max_examples=150, deadline=None)
@given(st.text() | st.text("aeinrst' 1.É́"))
def test_merges_match_reference_for_arbitrary_text(model, library, text):
    assert bpe_encode(model, text) == library.encode(text, add_special_tokens=False).ids


def test_pre_tokenization_matches_reference_for_common_scripts(model, library):
    text = " ".join(
        f"{char} a{char}b 1{char}2 .{char}'s"
        for char in map(chr, [*range(0x530), *range(0x2000, 0x2070)])
    )
    assert bpe_encode(model, text) == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("most_words", [0, 50, 100_000])
def test_encode_and_decode_match_reference_for_any_lexicon_size(
    spark, model, library, most_words
):
    docs = create_documents_df(spark, TEXTS)
    encoded_df = bpe.encode(
        docs, model, bpe.build_lexicon(docs, model, most_words=most_words)
    )
    expected = [
        library.encode(text or "", add_special_tokens=False).ids for text in TEXTS
    ]
    result = collect_by_id(
        encoded_df.withColumn("decoded", bpe.decode("token_ids", model)),
        "token_ids",
        "decoded",
    )
    assert result == [
        (ids, library.decode(ids, skip_special_tokens=False)) for ids in expected
    ]


def test_lexicon_contains_most_frequent_words(spark, model, tmp_path):
    docs = create_documents_df(spark, ["Often, often OFTEN twice", "rarely twice"])
    lexicon = Lexicon(
        bpe.build_lexicon(docs, model, most_words=2, folder=str(tmp_path))
    )
    assert np.sign(
        lexicon.look_up(pa.array(["often", "twice", "rarely", ","]))[1]
    ).tolist() == [1, 1, 0, 0]


def test_readable_decoding_restores_words_and_skips_unknown_ids(spark, model, library):
    ids = library.encode("Größe  über 😀 <|endoftext|>", add_special_tokens=False).ids
    df = create_df(
        spark,
        "doc_id long, ids array<int>",
        [(0, [-1, None, *ids, 10**6]), (1, None), (2, [])],
    )
    decoded_df = df.withColumn("text", bpe.decode("ids", model, readable=True))
    assert collect_by_id(decoded_df, "text") == [
        "größe über 😀 <|endoftext|>",
        None,
        "",
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        WordBpe(resolve_tokenizer_file("byte_bpe_50k.json"))
