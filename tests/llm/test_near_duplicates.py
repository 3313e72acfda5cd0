"""Tests for near-duplicate clustering against an all-pairs comparison, including large, heterogeneous groups."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import collect_set, lit

from forecourt.llm import linking, queries
from forecourt.llm.linking import link_within_groups
from forecourt.llm.minhash import MultiIndex, compute_shingle_sets
from forecourt.llm.near_duplicates import NearDuplicateDetector
from tests.brute_force import components
from tests.llm.brute_force import find_duplicate_clusters
from tests.llm.corpus import (
    to_arrow_array,
    make_docs_df,
    apply_random_edits,
    prose,
    read_sample_rows,
)
from tests.support import make_df, collect_sorted


def test_clusters_match_brute_force(spark, any_corpus):
    docs = read_sample_rows(any_corpus, "documents", "doc_id", "text")
    assert collect_sorted(
        queries.near_duplicate_classes(spark, any_corpus)
    ) == find_duplicate_clusters(docs, 3, "0.85")


def test_finds_all_links_in_chains_and_groups_spanning_many_tiles(spark):
    rng = random.Random(5)
    base = prose(rng, 150)
    chain = [prose(rng, 150)]
    passage = prose(rng, 80)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    variants = [apply_random_edits(rng, base, rng.randint(0, 9)) for _ in range(120)]
    texts = (
        chain
        + variants
        + [apply_random_edits(rng, variant, 2) for variant in variants[:50]]
    )
    texts += [passage + prose(rng, rng.randint(2, 40)) for _ in range(60)]
    # Boundary cases: 17 of 20 shared shingles meets the 0.85 Jaccard threshold; 16 of 20 does not.
    texts += [
        [f"W{number}" for number in range(22)],
        [f"w{number}" for number in range(19)],
    ]
    texts += [[f"v{number}" for number in range(length)] for length in (22, 18)]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))

    actual = NearDuplicateDetector(
        shingle_words=3, threshold=0.85, block_size=16
    ).classes(make_docs_df(spark, docs))
    assert collect_sorted(actual) == find_duplicate_clusters(docs, 3, "0.85")


@pytest.mark.parametrize("block_size", [16, 512])
def test_tile_replication_is_bounded_for_large_heterogeneous_group(
    spark, monkeypatch, block_size
):
    rng = random.Random(8)
    entry_counts = []
    original_tiles = linking._tiles
    base = prose(rng, 150)
    texts = [
        base,
        *(
            apply_random_edits(rng, base, rng.choice([1, 2, 7, 8, 9, 14]))
            for _ in range(500)
        ),
    ]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:20]]
    docs = list(enumerate(map(" ".join, texts)))

    def tiles_spy(tile_plan):
        tiles = original_tiles(tile_plan)
        entry_counts.append(
            tiles.selectExpr("coalesce(sum(size(entries)), 0)").first()[0]
        )
        return tiles

    monkeypatch.setattr(linking, "_tiles", tiles_spy)
    actual = NearDuplicateDetector(
        shingle_words=3, threshold=0.85, block_size=block_size
    ).classes(make_docs_df(spark, docs))

    assert collect_sorted(actual) == find_duplicate_clusters(docs, 3, "0.85")
    assert sum(entry_counts) <= 3 * len(docs)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = " ".join(prose(random.Random(6), 200))
    rows = [
        (2, text),
        (2, text),
        (3, f"{text.upper()} more"),
        (4, None),
        (5, ""),
        (None, text),
        (6, "a"),
        (6, "b"),
    ]
    docs = make_docs_df(spark, rows, "kept", "id", "text_hash", "own")
    deduplicated = NearDuplicateDetector().drop(docs)

    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated.select("doc_id", "kept")) == [
        (doc_id, "given") for doc_id in (None, 2, 4, 5, 6)
    ]


@pytest.mark.parametrize(
    "index", [MultiIndex(41), MultiIndex(9, 64, 1, 0), MultiIndex(20, 61, 4, 2)]
)
def test_signatures_within_hamming_radius_always_share_a_key(index):
    rng = np.random.default_rng(0)
    signatures = rng.integers(0, 2**index.bits, (500, index.length)).astype(
        index.symbol_type
    )
    perturbed = signatures.copy()
    chunks = np.array_split(np.arange(index.length), index.chunks)
    for row in perturbed:
        # Worst case: mismatches are distributed evenly across the chunks.
        positions = np.concatenate(
            [rng.permutation(chunk)[: index.chunk_errors + 1] for chunk in chunks]
        )
        row[rng.permutation(positions)[: index.radius]] ^= 1

    assert index.are_close(signatures, perturbed).all()
    assert (index.keys(signatures) == index.keys(perturbed)).any(axis=1).all()


def test_signature_distances_match_assumed_binomial_distribution():
    texts = [
        " ".join(f"{pair}-{word}" for word in range(size))
        for pair in range(2_000)
        for size in (100, 85)
    ]
    index = MultiIndex.for_similarity(0.85, miss_rate=1e-6)
    signatures = index.signatures(*compute_shingle_sets(to_arrow_array(texts), 1))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)

    assert distances.mean() == pytest.approx(128 * 0.15, rel=0.02)
    assert (
        distances.var() == pytest.approx(128 * 0.15 * 0.85, rel=0.1)
        and distances.max() <= index.radius
    )


def test_linking_covers_all_pairs_in_group_regardless_of_hub(scattered):
    rng = random.Random(7)
    positions = {node: rng.randrange(900) for node in range(300)}
    groups = {0: range(0, 200), 1: range(150, 298), 2: range(298, 300)}
    members = [
        (group, node, nodes[0], len(nodes))
        for group, nodes in groups.items()
        for node in nodes
    ]

    def make_comparator(items):
        return (
            lambda left, right: np.abs(items.to_numpy()[left] - items.to_numpy()[right])
            <= 4
        )

    items = make_df(scattered, "id bigint, item int", positions.items()).withColumn(
        "bytes", lit(1)
    )
    actual = link_within_groups(
        make_df(scattered, "group int, id bigint, hub bigint, size int", members),
        items,
        make_comparator,
        30,
    )
    expected_edges = [
        (a, b)
        for nodes in groups.values()
        for a in nodes
        for b in nodes
        if a < b and abs(positions[a] - positions[b]) <= 4
    ]
    assert {
        frozenset(row[1])
        for row in actual.groupBy("component").agg(collect_set("node")).collect()
    } == components(expected_edges)
