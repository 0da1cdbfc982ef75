"""Tests for ordinal regression parameter recovery and severity scoring of held-out texts."""

import random

import numpy as np
import pytest

from deskwatch.llm.ordinal import SparseMatrix, fit_ordinal, grade_probabilities
from deskwatch.llm.toxicity import drop_toxic, score_toxicity, train_severity
from tests.build import create_df
from tests.llm.texts import collect_by_id, create_documents_df, random_text

LABELS_SCHEMA = "doc_id long, grade int"
# Synthetic word stems that indicate each severity grade.
STEMS_BY_GRADE = [[], ["grumb"], ["snarl"], ["vexx", "snarl"]]


def make_graded_text(seed, grade, suffixes):
    rng = random.Random(seed)
    words = random_text(seed, 60).split()
    words += [stem + rng.choice(suffixes) for stem in STEMS_BY_GRADE[grade] * 3]
    return " ".join(rng.sample(words, len(words)))


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.poisson(0.4, (20_000, 5))
    weights = np.array([2, -1, 0.5, 0, 0])
    thresholds = np.array([-1, 0.5, 3])
    grades = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    features = SparseMatrix(
        *dense.nonzero(), dense[dense > 0].astype(float), dense.shape
    )
    fitted = fit_ordinal(features, grades, penalty=0.3)
    assert np.allclose(np.concatenate(fitted), [*weights, *thresholds], atol=0.08)
    probabilities = grade_probabilities(features.times(fitted[0]), fitted[1])
    assert np.allclose(
        probabilities.mean(axis=0), np.bincount(grades) / len(grades), atol=0.005
    )
    assert np.sign(fit_ordinal(features, grades, penalty=200)[0]).tolist() == [
        1,
        -1,
        1,
        0,
        0,
    ]


def test_four_grade_model_generalizes_to_unseen_texts_and_inflections(spark):
    train_df = create_documents_df(
        spark,
        [
            make_graded_text(n, n % 4, ["ed", "er", "ing", "y", "ful", "ous"])
            for n in range(600)
        ],
    )
    labels = [(n, n % 4) for n in range(600)] + [
        (3, 0),
        (None, 3),
        (4, None),
        (10**6, 1),
    ]
    model = train_severity(
        train_df.union(train_df), create_df(spark, LABELS_SCHEMA, labels), most_rows=400
    )
    assert model.grades.tolist() == [0, 1, 2, 3] and np.all(
        np.diff(model.thresholds) > 0
    )

    texts = [
        make_graded_text(n, n % 4, ["ish", "ation"]).title() for n in range(1000, 1100)
    ]
    texts += [
        None,
        "",
        "?!",
        random_text(1, 100_000),
        random_text(2, 20_000) + " vexxed snarler" * 100,
    ]
    grades = [n % 4 for n in range(100)] + [0, 0, 0, 0, 3]
    docs = create_documents_df(spark, texts)
    scored = collect_by_id(score_toxicity(docs, model), "severity", "toxic")
    assert [(round(severity), toxic) for severity, toxic in scored] == [
        (grade, grade > 0) for grade in grades
    ]
    assert collect_by_id(drop_toxic(docs, model, reject_from=2), "doc_id") == [
        n for n, grade in enumerate(grades) if grade < 2
    ]


@pytest.mark.parametrize(
    ("labels", "severity"),
    [
        ([], 0),
        ([(0, 0), (1, 0)], 0),
        ([(0, 2)], 2),
        ([(0, 0), (1, 0), (2, 0), (3, 1)], 0.25),
    ],
)
def test_uninformative_labels_yield_constant_severity(spark, labels, severity):
    docs = create_documents_df(spark, ["one", "two", "six", "ten"])
    model = train_severity(docs, create_df(spark, LABELS_SCHEMA, labels))
    assert collect_by_id(score_toxicity(docs, model), "severity") == pytest.approx(
        [severity] * 4
    )
