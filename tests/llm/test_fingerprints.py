"""Tests for Merkle tree fingerprints against a reference implementation, tree similarity and edit detection."""

import random

import pytest
from pyspark.sql import functions as F

from forecourt.llm.fingerprints import (
    fingerprint,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
)
from tests.llm.brute_force import sha256
from tests.llm.corpus import EDGE_CASE_DOCS, make_docs_df, prose
from tests.support import make_df, sort_rows, collect_sorted

LINES = [
    f"{number} {' '.join(prose(random.Random(number), 5))}" for number in range(1, 201)
]


def compute_expected_root_hash(text):
    sections, leaves = [], ""
    for paragraph in (text or "").split("\n"):
        leaves += sha256(f"paragraph:{paragraph}")
        if not paragraph or leaves[-1] in "08":
            sections, leaves = [*sections, leaves], ""
    return sha256(
        "root:"
        + "".join(
            sha256(f"section:{leaves}") for leaves in filter(None, [*sections, leaves])
        )
    )


def build_merkle_trees(spark, docs):
    return fingerprint(
        make_docs_df(
            spark,
            [(doc_id, "\n".join(lines)) for doc_id, lines in docs],
            "side",
            "hash",
            "old",
        )
    )


@pytest.mark.parametrize(
    "docs", [[], [*EDGE_CASE_DOCS, (None, "\n".join(LINES)), (4, "x"), (20, "x\n")]]
)
def test_root_hashes_match_reference_without_python_udf_or_shuffle(spark, docs):
    roots = fingerprint(make_docs_df(spark, docs, "tree", "fingerprint")).select(
        "doc_id", "fingerprint"
    )
    assert collect_sorted(roots) == sort_rows(
        (doc_id, compute_expected_root_hash(text)) for doc_id, text in docs
    )

    plan = (
        fingerprint(spark.range(1).selectExpr("string(id) AS text"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Python" not in plan and "Exchange" not in plan and plan.count("split(") == 1


def test_insertion_changes_only_one_branch(spark):
    versions = build_merkle_trees(
        spark, [(1, LINES), (2, [*LINES[:7], "inserted", *LINES[7:]])]
    )
    before, after = (
        set(hashes)
        for _, hashes in collect_sorted(versions.select("doc_id", "tree.sections.hash"))
    )
    assert (
        len(before) > 15 and len(before - after) <= 1 and 1 <= len(after - before) <= 2
    )


def test_similarity_is_fraction_of_text_in_shared_paragraphs(spark):
    pairs = [
        (0, None, ""),
        (1, "abc\nx", "abc\ny"),
        (2, "abc", "abd"),
        (3, "abc", "abc\nabc\nlonger."),
        (4, "a", None),
    ]
    similarity = tree_similarity(build_merkle_tree("one"), build_merkle_tree("other"))
    actual = collect_sorted(
        make_df(spark, "at int, one string, other string", pairs).select(
            "at", F.round(similarity, 3)
        )
    )
    assert actual == [(0, 1.0), (1, 0.667), (2, 0.0), (3, 0.5), (4, 0.0)]


def test_similarity_counts_shared_sentences_in_differing_paragraphs(spark):
    unpunctuated = " ".join(prose(random.Random(0), 1_000))[:3_999]
    pairs = [
        (0, "It rains. We stay.", "It rains. We walk."),
        (1, "雨です。行く。", "雨です。来る。"),
        (2, unpunctuated, unpunctuated[:2_000] + unpunctuated[2_000:].upper()),
        (3, "." * 5_000, "?" * 5_000),
    ]
    similarity = tree_similarity(build_merkle_tree("one"), build_merkle_tree("other"))
    actual = collect_sorted(
        make_df(spark, "at int, one string, other string", pairs).select(
            "at", F.round(similarity, 3)
        )
    )
    assert actual == [(0, 0.474), (1, 0.5), (2, 0.5), (3, 0.0)]


def test_edits_are_located_by_paragraph(spark):
    edited_lines = [*LINES[:49], "changed", *LINES[50:120], *LINES[121:]]
    before = build_merkle_trees(
        spark, [(1, LINES), (2, LINES), (2, LINES), (3, "abc"), (4, "a"), (None, "aa")]
    )
    after = build_merkle_trees(
        spark, [(1, edited_lines), (2, LINES), (3, "bac"), (5, [""]), (None, "aaa")]
    )

    assert collect_sorted(locate_edits(before, after)) == [
        (None, "added", None, 3, 1),
        (1, "added", None, 50, 7),
        (1, "removed", 50, None, len(LINES[49])),
        (1, "removed", 121, None, len(LINES[120])),
        (3, "moved", 1, 2, 1),
        (3, "moved", 2, 1, 1),
        (4, "removed", 1, None, 1),
        (5, "added", None, 1, 0),
    ]
    assert locate_edits(
        build_merkle_trees(spark, []), build_merkle_trees(spark, [])
    ).isEmpty()
