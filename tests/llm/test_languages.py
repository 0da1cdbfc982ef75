"""Tests for language filter bitmasks, false-positive correction and language identification on held-out texts."""

import numpy as np
import pyarrow as pa

from deskwatch.llm.languages import (
    LanguageFilters,
    identify_languages,
    train_language_filters,
)
from tests.build import create_df
from tests.llm.texts import collect_by_id, create_documents_df, random_text

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {
    "aa": "ba co di fu ta",
    "bb": "sch ei ung ta ko",
    "cc": "ой на ст ри ко",
    "dd": "日 本 語 の 文",
}


def random_profiles(sizes):
    rng = np.random.default_rng(0)
    return {
        f"l{i}": rng.integers(2**64, size=size, dtype=np.uint64)
        for i, size in enumerate(sizes)
    }


def test_single_lookup_returns_all_languages_containing_ngram():
    profiles = random_profiles([500] * 11)
    profiles["l9"] = profiles["l2"]
    filters = LanguageFilters.of(profiles, bits_per_gram=16)
    hit_rates = np.unpackbits(
        filters.masks(profiles["l2"]), axis=1, bitorder="little"
    ).mean(axis=0)
    assert (
        np.flatnonzero(hit_rates == 1).tolist() == [2, 9]
        and np.sort(hit_rates)[-3] < 0.03
    )


def test_saturated_filter_scores_are_corrected_for_false_positives():
    filters = LanguageFilters.of(random_profiles([60_000, 100]), bits_per_gram=1)
    assert filters.false_positive_rates[0] > 0.7
    text = random_text(1, 30_000, " ".join(map(chr, range(0x4E00, 0x6000))))
    assert np.abs(filters.shares(pa.array([text]))).max() < 0.05


def test_identifies_held_out_texts_despite_wrong_and_missing_labels(spark):
    rows = [
        (random_text(n, 80, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for n in range(300 if lang == "aa" else 10)
    ]
    rows += [
        (random_text(0, 80, SYLLABLES["bb"]), "aa"),
        (random_text(1, 900, SYLLABLES["cc"]), None),
        (None, "ee"),
        ("12", "ff"),
    ]
    filters = train_language_filters(create_df(spark, LABELLED_SCHEMA, rows))
    assert sorted(filters.languages) == list(SYLLABLES)
    cases = [
        (random_text(f"new{n}", 6, syllables).upper(), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(20)
    ]
    cases += [
        (
            f"{random_text(1, 2_000, SYLLABLES['aa'])} {random_text(2, 200_000, SYLLABLES['bb'])}",
            "bb",
        )
    ]
    cases += [(None, "und"), ("", "und"), ("12 + ½ 😀", "und")]
    docs = create_documents_df(spark, [text for text, _ in cases] + ["ω"])
    result = collect_by_id(identify_languages(docs, filters), "lang_pred", "score")
    assert [lang for lang, _ in result[:-1]] == [lang for _, lang in cases]
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1 for lang, score in result[:-1]
    )
    assert result[-1][0] in SYLLABLES


def test_predicts_undetermined_when_trained_without_labels(spark):
    filters = train_language_filters(
        create_df(spark, LABELLED_SCHEMA, [("words", None)])
    )
    assert collect_by_id(
        identify_languages(create_documents_df(spark, ["words"]), filters),
        "lang_pred",
        "score",
    ) == [("und", 0)]
