"""Tests for closed syncmers against their definition, and for matching and similarity based on them."""

import pytest
from pyspark.sql import functions as F

from deskwatch.llm.syncmers import (
    closed_syncmers,
    format_fingerprint,
    fingerprint,
    likeness,
    matches,
)
from tests.build import create_df, physical_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    replace_random_words,
    random_text,
)


def compare_pairs(spark, pairs, compare_fn):
    df = create_df(
        spark,
        "doc_id long, a string, b string",
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
    )
    df = df.withColumns({"a": closed_syncmers("a"), "b": closed_syncmers("b")})
    return collect_by_id(
        df.withColumn("result", compare_fn(F.col("a"), F.col("b"))), "result"
    )


@pytest.mark.parametrize(("k", "s"), [(8, 2), (4, 1), (5, 3)])
def test_anchors_are_kmers_with_minimal_smer_at_either_end(spark, k, s):
    words = random_text(1, 500, "a b c").split()
    smers = [(pos, words[pos : pos + s]) for pos in range(len(words) - s + 1)]
    smers_df = create_df(spark, "doc_id long, run array<string>", smers)
    hashes = collect_by_id(
        smers_df.withColumn(
            "hash",
            F.xxhash64(*(F.xxhash64(smers_df.run[offset]) for offset in range(s))),
        ),
        "hash",
    )
    kmer_starts = range(len(words) - k + 1)
    expected = [
        pos
        for pos in kmer_starts
        if min(hashes[pos : pos + k - s + 1]) in (hashes[pos], hashes[pos + k - s])
    ]
    (anchors,) = collect_by_id(
        fingerprint(create_documents_df(spark, [" ".join(words)]), k=k, s=s), "anchors"
    )
    anchors = {
        anchor["position"]: anchor["hash"]
        for anchor in anchors
        if anchor["position"] in kmer_starts
    }
    assert list(anchors) == expected
    assert len(set(anchors.values())) == len(
        {tuple(words[pos : pos + k]) for pos in anchors}
    )


def test_shared_passage_matches_at_correct_offset_in_any_context(spark):
    pairs = [
        (
            f"{random_text(f'a{n}', 20)} {random_text(n, 13)} x",
            f"{random_text(f'b{n}', 27)} {random_text(n, 13)} y",
        )
        for n in range(100)
    ]
    for pair_matches in compare_pairs(spark, pairs, matches):
        assert any(
            match["right"] - match["left"] == 7 and 20 <= match["left"] <= 25
            for match in pair_matches
        )


def test_similarity_decreases_with_more_edits(spark):
    text = random_text(1, 2000)
    variants = [
        text.replace(" ", " \n"),
        replace_random_words(text, 0, 10),
        replace_random_words(text, 0, 100),
        replace_random_words(text, 0, 400),
        random_text(2, 2000),
    ]
    scores = compare_pairs(spark, [(text, variant) for variant in variants], likeness)
    assert scores == sorted(set(scores), reverse=True) and (scores[0], scores[-1]) == (
        1,
        0,
    )
    assert compare_pairs(
        spark, [(None, ""), ("", "a"), ("a", "a"), ("a", "b")], likeness
    ) == [1, 0, 1, 0]


def test_text_without_spaces_has_anchors_throughout(spark):
    text = random_text(1, 300, "日 本 語 の 文 章 で す 長 い").replace(" ", "")
    assert compare_pairs(spark, [(text, text[5:] + "終")], likeness)[0] > 0.8


def test_fingerprint_is_empty_only_for_blank_text_and_uses_no_python_udf(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 100_000)] * 2
    fingerprints_df = fingerprint(create_documents_df(spark, texts)).withColumn(
        "print", format_fingerprint("anchors")
    )
    fingerprints = collect_by_id(fingerprints_df, "print")
    assert (
        fingerprints[:3] == [""] * 3 and len(set(fingerprints)) == len(texts) // 2 - 2
    )
    assert not any(
        keyword in physical_plan(fingerprints_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )
