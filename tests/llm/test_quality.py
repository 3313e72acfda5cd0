"""Tests for the ordinal quality model: gradients, monotonicity and accuracy on held-out documents."""

import random

import numpy as np
import pytest

from forecourt.llm import queries
from forecourt.llm.batches import lengths_to_offsets, offsets_to_parent_indices
from forecourt.llm.quality import BLOCK_ENTRIES, QualityModel, cumulative_link_loss
from forecourt.llm.training import is_held_out, sample_per_label, minimize, sigmoid
from tests.llm.corpus import EDGE_CASE_DOCS, make_docs_df, prose, read_sample_rows
from tests.support import make_df, collect_sorted

GRADES = (1, 2, 4, 5)


def generate_graded_rows(rng, doc_ids):
    """Yield (doc_id, text, grade) rows, where lower grades have more uppercase words ending in "!!"."""
    for doc_id in doc_ids:
        rank = doc_id % len(GRADES)
        words = [
            word if rng.random() < 0.1 + 0.3 * rank else f"{word.upper()}!!"
            for word in prose(rng, 150)
        ]
        yield doc_id, " ".join(words), GRADES[rank]


@pytest.fixture(scope="module")
def model(spark):
    train_df = make_df(
        spark,
        "doc_id bigint, text string, grade int",
        generate_graded_rows(random.Random(3), range(600)),
    )
    return QualityModel.fit(train_df, train_df, per_grade=120, max_entries=55_000)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    examples = (
        rng.integers(0, 6, 60),
        rng.random(60),
        np.arange(0, 61, 3),
        np.arange(20) % 4,
        rng.random(20),
    )
    objective = cumulative_link_loss(*examples, n_grades=4, penalty=0.3)
    params = rng.normal(size=9)
    numerical_gradient = [
        (objective(params + step)[0] - objective(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(9)
    ]

    assert objective(params)[1] == pytest.approx(numerical_gradient, abs=1e-5)
    assert objective(minimize(objective, params, tolerance=1e-12))[1] == pytest.approx(
        np.zeros(9), abs=1e-3
    )


def test_two_grade_loss_equals_logistic_loss_when_examples_span_blocks():
    rng = np.random.default_rng(1)
    offsets = lengths_to_offsets([1, 3 * BLOCK_ENTRIES, *[BLOCK_ENTRIES // 3] * 7, 2])
    indices = rng.integers(0, 6, offsets[-1])
    values = rng.normal(0, 0.01, offsets[-1])
    ranks = np.arange(10) % 2
    params = rng.normal(size=7)
    loss, gradient = cumulative_link_loss(
        indices, values, offsets, ranks, np.ones(10), n_grades=2, penalty=0.0
    )(params)

    matrix = np.c_[
        -np.ones(10),
        np.bincount(
            6 * offsets_to_parent_indices(offsets) + indices, values, 60
        ).reshape(10, 6),
    ]
    assert loss == pytest.approx(
        np.sum(np.logaddexp(0, matrix @ params) - ranks * (matrix @ params))
    )
    assert gradient == pytest.approx((sigmoid(matrix @ params) - ranks) @ matrix)


def test_grades_unseen_documents_accurately_with_monotonic_tail_probabilities(
    spark, model
):
    test_df = make_df(
        spark,
        "doc_id bigint, text string, grade int",
        generate_graded_rows(random.Random(4), range(80)),
    )
    columns = ["doc_id", "grade", "expected_grade", "tail_probability"]
    by_grade = np.array(
        [
            collect_sorted(model.grade(test_df, grade).select(columns))
            for grade in range(1, 7)
        ]
    )
    labels = by_grade[0, :, 1]
    predictions = by_grade[0, :, 2]
    tail_probs = by_grade[:, :, 3]

    assert (np.diff(model.thresholds) > 0).all() and np.abs(
        labels - predictions
    ).mean() < 0.3
    assert (np.diff(tail_probs, axis=0) <= 0).all() and tail_probs.sum(
        axis=0
    ) == pytest.approx(predictions)
    assert ((tail_probs[3] >= 0.5) == (labels >= 4)).mean() > 0.95


def test_quality_filter_matches_labels_on_held_out_sample(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    predictions = collect_sorted(
        queries.quality_grades(spark, sample_dir)
        .filter(is_held_out())
        .select("doc_id", "keep")
    )
    assert (
        np.mean(
            [keep == labels[doc_id] for doc_id, keep in predictions if doc_id in labels]
        )
        >= 0.98
    )


def test_rejects_blank_texts_and_grades_other_edge_cases(spark, model):
    docs = make_docs_df(
        spark, [*EDGE_CASE_DOCS, (4, "x"), (None, "")], "keep", "expected_grade"
    )
    graded = collect_sorted(
        model.grade(docs, 2).select(
            "doc_id", "expected_grade", "tail_probability", "keep"
        )
    )

    assert [row[1:] for row in graded[:5]] == [(1.0, 0.0, False)] * 5
    assert graded[5] == graded[6] and all(1 < row[1] < 5 for row in graded[5:])
    assert model.grade(make_docs_df(spark, []), 2).isEmpty()


@pytest.mark.parametrize(
    ("ratings", "grade"), [([], None), ([(1, 3), (1, 3), (2, None), (9, 1)], 3.0)]
)
def test_keeps_non_blank_texts_when_trained_on_fewer_than_two_grades(
    spark, ratings, grade
):
    docs = make_docs_df(spark, [(1, "a b"), (2, "c")], "label", "slots")
    model = QualityModel.fit(docs, make_df(spark, "doc_id bigint, grade int", ratings))
    assert (
        collect_sorted(model.grade(docs, 2).select("expected_grade", "keep"))
        == [(grade, True)] * 2
    )


def test_stratified_sample_is_capped_per_label_and_reweighted(spark):
    docs = spark.range(5_000).selectExpr(
        "id AS doc_id", "string(id) AS text", "int(id < 40) AS label"
    )
    sample = sample_per_label(docs, docs, per_label=62)
    assert collect_sorted(sample.groupBy("label", "weight").count()) == [
        (0, 80.0, 62),
        (1, 1.0, 40),
    ]
