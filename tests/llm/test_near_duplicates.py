"""Tests for near-duplicate clustering, with a brute-force pairwise comparison as reference."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from deskwatch.llm.bottom_k import SimilarityRule, min_sketch_overlap
from deskwatch.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.build import create_df
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    replace_random_words,
    random_text,
    split_words,
)


def brute_force_clusters(texts, shingle_words, threshold_pct):
    word_lists = [split_words(ascii_lower(text)) for text in texts]
    shingle_sets = [
        set(zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))))
        for words in word_lists
    ]
    component = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if component[i] != component[j] and (overlap := len(left & right)):
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                low, high = sorted((component[i], component[j]))
                component = [low if label == high else label for label in component]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(component)
    ]


def make_near_duplicate_chain(text, length, n_edits):
    """Return a chain of texts in which only adjacent texts are near-duplicates."""
    return [text := replace_random_words(text, step, n_edits) for step in range(length)]


def test_similarity_estimate_counts_shared_values_in_union_sketch():
    rng = np.random.default_rng(0)
    query, *candidates = (
        np.sort(rng.choice(60, size, replace=False)) for size in (40, *range(10, 60))
    )
    overlaps = [
        np.isin(
            np.union1d(query, candidate)[:16], np.intersect1d(query, candidate)
        ).sum()
        for candidate in candidates
    ]
    for min_overlap in range(1, 17):
        expected = [overlap >= min_overlap for overlap in overlaps]
        assert (
            SimilarityRule(3, Fraction(1, 2), 16, min_overlap)
            .plausible(query, candidates)
            .tolist()
            == expected
        )


def test_min_sketch_overlap_bounds_false_negative_rate():
    # With a sketch of size 2, P(overlap = 0) = 0.04 and P(overlap <= 1) = 0.36.
    assert [min_sketch_overlap(2, 0.8, rate) for rate in (0.01, 0.1, 0.4)] == [0, 1, 2]


@pytest.mark.parametrize(
    "tile_bytes", [2**21, 10_000], ids=["whole_neighbourhoods", "small_tiles"]
)
def test_clusters_match_brute_force(spark, tile_bytes):
    template = random_text("template", 150)
    boundary = random_text("boundary", 102).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            replace_random_words(random_text("family", 200), n, 1 + n % 7)
            for n in range(120)
        ),
        *(f"{template} {random_text(n, 5 + n)}" for n in range(40)),
        *make_near_duplicate_chain(random_text("chain", 300), 25, 7)[::-1],
        *(" ".join(boundary[:size]) for size in (102, 87)),
        " ".join(boundary[16:]),
        *("two words", "TWO\twords", "words two", "É", "é"),
        *(
            random_text("long", 30_000),
            replace_random_words(random_text("long", 30_000), 0, 500),
            replace_random_words(random_text("long", 30_000), 1, 1_500),
        ),
    ]
    result = find_near_duplicates(
        create_documents_df(spark, texts),
        shingle_words=3,
        threshold=0.85,
        tile_bytes=tile_bytes,
    )
    assert_same_rows(result, brute_force_clusters(texts, 3, 85))


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    first, second, third = (random_text(n, 200) for n in range(3))
    near_duplicate = replace_random_words(first, 0, 1)
    rows = [
        (None, first),
        (7, first),
        (5, second),
        *[(5, near_duplicate), (None, third), (8, "")] * 2,
    ]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, "doc_id long, text string", rows)
    )
    assert_same_rows(
        deduplicated_df,
        [(5, near_duplicate), (5, second), (None, third), (8, ""), (8, "")],
    )
