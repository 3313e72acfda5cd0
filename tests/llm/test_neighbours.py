"""Tests for nearest-neighbour search against brute force, and for early candidate pruning in the scan."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from forecourt.llm import queries
from forecourt.llm.dimension_scan import QueryBatch, Segment, scan
from forecourt.llm.neighbours import VectorIndex
from tests.llm.brute_force import find_nearest_neighbors
from tests.llm.corpus import read_sample_rows
from tests.support import assert_close, collect_sorted


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).withColumns(
        {"list": lit("given"), "score": lit("given")}
    )


def test_search_on_sample_has_high_recall_and_exact_scores(spark, sample_dir):
    vectors = dict(read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    expected = find_nearest_neighbors(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    actual = collect_sorted(queries.nearest_neighbours(spark, sample_dir))
    recall = len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)

    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall >= 0.9 and {row[4] for row in actual} == {recall}
    assert [row[3] for row in actual] == pytest.approx(
        [math.dist(vectors[row[0]], vectors[row[2]]) for row in actual], 1e-12
    )


def test_ties_are_broken_by_smallest_id_across_segments(spark):
    grid = np.random.default_rng(0).integers(1, 4, (600, 20)).astype(float)
    grid[::3] = grid[0]
    vectors = dict(enumerate(grid.tolist()))
    vectors_df = embeddings(spark, vectors.items())
    index = VectorIndex.build(vectors_df, segment_values=64 * 30)

    assert index.segments.selectExpr(
        "max(size(ids)) < 60", "sum(size(ids))"
    ).first() == (True, 600)
    assert_close(
        collect_sorted(index.search(vectors_df.filter("vec_id < 100"), 5)),
        find_nearest_neighbors(vectors, range(100), 5),
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {1: [1.0, 0.0], 2: [2.0**127, -(2.0**127)], 3: [0.0, 2.0], 4: [1.0, 0.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = embeddings(
        spark,
        [
            *valid.items(),
            *enumerate(invalid, start=10),
            (None, [1.0, 1.0]),
            (3, [0.0, 2.0]),
        ],
    )
    assert_close(
        collect_sorted(VectorIndex.build(vectors_df).tuned(10).search(vectors_df, 10)),
        find_nearest_neighbors(valid, valid, 10),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_rows_with_fewer_than_two_vectors(spark, rows):
    index = VectorIndex.build(vectors_df := embeddings(spark, rows)).tuned(10)
    result = index.search(vectors_df, 10)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result.isEmpty() and index.recall(vectors_df, result, 10) is None


def test_scan_prunes_most_candidates_early_and_keeps_nearest_neighbours():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(100, 128))[np.arange(3_000) % 100] + 0.3 * rng.normal(
        size=(3_000, 128)
    )
    rotated = vectors @ np.linalg.qr(rng.normal(size=(128, 128)))[0]
    ids = np.arange(3_000)
    segment = Segment(ids, vectors, np.split(rotated.astype(np.float32), 8, axis=1))
    result = scan(
        segment,
        QueryBatch(ids[:40], vectors[:40], rotated[:40], np.full(40, np.inf)),
        k=10,
        confidence=2.1,
    )

    assert result.ids.tolist() == [
        row[2]
        for row in find_nearest_neighbors(dict(enumerate(vectors)), range(40), 10)
    ]
    assert result.pairs_per_block[1] < 0.05 * result.pairs_per_block[0]


def test_tiny_and_empty_segments_do_not_change_results(spark):
    points = np.random.default_rng(3).normal(size=(40, 4)).tolist()
    vectors_df = spark.createDataFrame(
        list(enumerate(points)), "vec_id long, embedding array<double>"
    )
    tiny_segment_index = VectorIndex.build(vectors_df, segment_values=1)
    default_index = VectorIndex.build(vectors_df)
    queries_df = vectors_df.filter("vec_id < 12")
    assert collect_sorted(tiny_segment_index.search(queries_df, 3)) == collect_sorted(
        default_index.search(queries_df, 3)
    )
