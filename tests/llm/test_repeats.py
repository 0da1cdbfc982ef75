"""Tests for repeated passage detection against a brute-force n-gram count."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from deskwatch.llm.repeats import (
    _HOT_PREFIX_FRACTION,
    _HOT_PREFIX_SAMPLE_HITS,
    find_repeats,
    remove_repeats,
)
from deskwatch.llm.suffix_tree import AnchoredSuffixes, find_subtree_repeats
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    replace_random_words,
    random_text,
    split_words,
)


def find_repeated_word_positions(texts, window):
    ngrams = [
        list(zip(*(split_words(text)[offset:] for offset in range(window))))
        for text in texts
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    repeat_starts = (
        [pos for pos, ngram in enumerate(doc_ngrams) if counts[ngram] > 1]
        for doc_ngrams in ngrams
    )
    return [
        {pos + offset for pos in starts for offset in range(window)}
        for starts in repeat_starts
    ]


def build_suffix_leaves(texts, window, seed, most_bytes, groups):
    suffixes = AnchoredSuffixes(pa.array(texts, pa.string()), window, seed)
    rng = np.random.default_rng(0)
    prefixes, counts = np.unique(
        suffixes.sample_prefixes(_HOT_PREFIX_SAMPLE_HITS / most_bytes, rng),
        return_counts=True,
    )
    return pa.table(
        suffixes.leaves(prefixes[counts >= _HOT_PREFIX_SAMPLE_HITS], groups, salt=7)
    ).rename_columns({"text": "key"})


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(st.text("abc", max_size=40).map(" ".join), min_size=1, max_size=6),
    sizes=st.sampled_from([(2, 1), (5, 1), (6, 2), (7, 4)]),
    most_bytes=st.sampled_from([1, 10, 30, 60, 120, 10_000]),
)
def test_subtrees_find_all_repeats_regardless_of_hot_prefixes(texts, sizes, most_bytes):
    leaves = build_suffix_leaves(texts, *sizes, most_bytes, groups=5)
    covered = [set() for _ in texts]
    for group in leaves["group"].unique():
        for repeat in find_subtree_repeats(
            leaves.filter(pc.field("group") == group), *sizes
        ).to_pylist():
            covered[repeat["key"]] |= set(
                range(repeat["first_word"], repeat["first_word"] + repeat["n_words"])
            )
    assert covered == find_repeated_word_positions(texts, sizes[0])


def test_groups_stay_balanced_on_skewed_input():
    common_line = random_text("line", 20)
    texts = [
        f"{random_text(n, 60)} {common_line} {random_text(-n - 1e3, 60)}"
        for n in range(1000)
    ]
    texts += [random_text("copy", 140)] * 1000 + ["la " * 100_000]
    leaves = build_suffix_leaves(
        texts, 35, 8, most_bytes=80_000 * _HOT_PREFIX_FRACTION, groups=40
    )
    sizes = np.bincount(
        leaves["group"], pc.binary_length(leaves["stretch"]).fill_null(0)
    )
    assert 80_000 < sizes.mean() and sizes.max() < 1.5 * sizes.mean()


def test_removed_words_match_brute_force(spark):
    rng = random.Random(2)
    passage = random_text("passage", 50)
    base = random_text("base", 400)
    contexts = [random_text(n, rng.randrange(30), "a b") for n in range(800)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{before}\n{passage}\t{after}"
            for before, after in zip(contexts, contexts[400:])
        ),
        *(replace_random_words(base, n, 12) for n in range(4)),
        *[random_text("copy", 80)] * 300,
        *[random_text("short", 34)] * 2,
        *[random_text("just", 35)] * 2,
        f"{random_text('own', 40)} once more {random_text('own', 40)}",
        passage.upper(),
        "la " * 35,
        "lu " * 36,
        random_text("long", 40_000),
    ]
    result = collect_by_id(
        find_repeats(create_documents_df(spark, texts), group_bytes=2**13),
        "n_words",
        "n_removed",
        "kept_text",
    )
    for text, covered, (n_words, n_removed, kept_text) in zip(
        texts, find_repeated_word_positions(texts, 35), result, strict=True
    ):
        words = split_words(text)
        assert (n_words, n_removed) == (len(words), len(covered))
        assert split_words(kept_text) == [
            word for pos, word in enumerate(words) if pos not in covered
        ]
        assert covered or kept_text == text


def test_unique_oversized_window_is_not_a_repeat(spark):
    unique, duplicate = (
        f"{random_text(letter, 40)} {letter * 200_000} {random_text(letter * 2, 40)}"
        for letter in "ab"
    )
    assert collect_by_id(
        find_repeats(
            create_documents_df(spark, [unique, duplicate, duplicate]),
            group_bytes=2**16,
        ),
        "n_removed",
    ) == [0, 81, 81]
    assert collect_by_id(
        find_repeats(create_documents_df(spark, [random_text("only", 40)])), "n_removed"
    ) == [0]


def test_repeats_are_maximal_spans_and_removal_preserves_remaining_whitespace(spark):
    texts = [
        "é one two\nthree four  stays\n",
        "x\n\none two three four",
        "two three four",
        None,
    ]
    docs = create_documents_df(spark, texts)
    spans = collect_by_id(find_repeats(docs, window=3, passes=1), "repeats")
    assert [
        [text[span["start"] : span["end"]] for span in doc_spans]
        for text, doc_spans in zip(texts, spans)
    ] == [
        ["one two\nthree four"],
        ["one two three four"],
        ["two three four"],
        [],
    ]
    assert collect_by_id(remove_repeats(docs, window=3), "doc_id", "text") == [
        (0, "é stays\n"),
        (1, "x\n\n"),
        (3, None),
    ]
