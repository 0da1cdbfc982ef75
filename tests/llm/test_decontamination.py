"""Tests for benchmark decontamination, with a brute-force n-gram search as reference."""

import random
import re

import pytest

from deskwatch.llm.decontamination import drop_contaminated, find_contamination
from tests.build import create_df, physical_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    create_documents_df,
    random_text,
)

ITEMS_SCHEMA = "item_id long, text string"


def normalize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(text, items, window):
    words = normalize_words(text)
    matched_positions = set()
    matched_items = set()
    for item_id, item_words in (
        (item_id, normalize_words(item_text)) for item_id, item_text in items
    ):
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(words) if width else 0):
            if tuple(words[start : start + width]) in ngrams:
                matched_positions |= set(range(start, start + width))
                matched_items |= {str(item_id)} - {"None"}
    return len(words), len(matched_positions), sorted(matched_items)


@pytest.mark.parametrize(
    "automaton_bytes", [2**19, 120], ids=["one_automaton", "in_parts"]
)
def test_hit_counts_and_items_match_brute_force(spark, automaton_bytes):
    rng = random.Random(1)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "A", "b", "ab", "é", "É"]) + rng.choice(" ,\n_")
            for _ in range(n_words)
        )

    items = [(n, generate_text(n)) for n in range(3, 12)]
    items += [
        items[0],
        (20, items[4][1]),
        (None, "Leading and"),
        (21, None),
        (22, "?!"),
        (23, "😀👍🏽"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng.randrange(40)) for _ in range(200)),
        generate_text(30_000),
    ]
    docs = create_documents_df(spark, texts)
    benchmark = create_df(spark, ITEMS_SCHEMA, items)
    result = find_contamination(
        docs, benchmark, window=4, automaton_bytes=automaton_bytes
    )
    assert collect_by_id(result, "n_words", "n_hit", "items") == [
        brute_force_contamination(text, items, 4) for text in texts
    ]


def test_question_and_answer_spans_use_original_text_offsets(spark):
    benchmark = create_df(
        spark,
        "name string, question string, answer string",
        [("q1", "Où est la gare?", "À gauche")],
    )
    text = "😀 Hé!  Où\tEST -- la (gare) ... c'est À GAUCHE."
    docs = create_documents_df(spark, ["ü", text])
    result = find_contamination(
        docs, benchmark, item_id="name", item_texts=["question", "answer"]
    )
    spans = collect_by_id(result, "spans")[1]
    assert [text[span["start"] : span["end"]] for span in spans] == [
        "Où\tEST -- la (gare",
        "À GAUCHE",
    ]
    assert [(span["first_word"], span["n_words"]) for span in spans] == [(2, 4), (8, 2)]


def test_matches_do_not_cross_documents_and_plan_has_no_shuffle(spark):
    words = random_text(1, 10).split()
    texts = [
        " ".join(words[:5]),
        " ".join(words[5:]),
        " ".join(words[:9]),
        " ".join(words),
        None,
    ]
    docs = create_df(
        spark, "doc_id long, text string", list(enumerate(texts))
    ).coalesce(1)
    clean_df = drop_contaminated(docs, create_df(spark, ITEMS_SCHEMA, [(1, texts[3])]))
    assert collect_by_id(clean_df, "doc_id") == [0, 1, 2, 4]
    assert "Exchange" not in physical_plan(clean_df)


def test_empty_benchmark_has_no_matches(spark):
    assert collect_by_id(
        find_contamination(
            create_documents_df(spark, ["a b"]), create_df(spark, ITEMS_SCHEMA, [])
        ),
        "n_words",
        "n_hit",
    ) == [(2, 0)]
