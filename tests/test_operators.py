"""Tests for the generic operators, using brute-force references and partitioning typical of large inputs."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, levenshtein, lit, struct

from forecourt.operators import gates
from forecourt.operators.clustering import k_means
from forecourt.operators.components import connected_components
from forecourt.operators.frames import union_all
from forecourt.operators.fuzzy import fuzzy_match_names
from forecourt.operators.incremental import (
    MAX_GAPS,
    find_new_rows,
    filter_to_batch_periods,
    generate_surrogate_key,
)
from forecourt.operators.raking import estimate_gaps
from forecourt.operators.sequences import fill_backward, smooth_exponentially
from forecourt.operators.statistics import fit_least_squares
from tests import brute_force
from tests.support import assert_close, day, make_df, collect_sorted


def test_union_aligns_columns_by_name(spark):
    dfs = [
        make_df(spark, "a int, b string", [(1, "x")]),
        make_df(spark, "c int, a int", [(3, 2)]),
    ]
    assert collect_sorted(union_all(dfs)) == [(1, "x", None), (2, None, 3)]


def test_null_safe_matching_applies_only_to_nullable_keys(spark):
    batch_df = make_df(
        spark, "a string, b string", [("x", None), (None, "x"), ("x", "")]
    )
    existing_df = make_df(spark, "a string, b string", [("x", None), (None, "x")])
    assert collect_sorted(
        find_new_rows(batch_df, existing_df, ["a", "b"], nullable=["b"])
    ) == [(None, "x"), ("x", "")]


def test_existing_rows_are_filtered_to_batch_periods(spark):
    existing_df = spark.range(1_000)
    assert (
        filter_to_batch_periods(existing_df, spark.range(0, 1_000, 500), "id").count()
        == 2
    )
    assert (
        filter_to_batch_periods(existing_df, spark.range(100, 501, 2), "id").count()
        == 401 - MAX_GAPS
    )
    assert (
        filter_to_batch_periods(
            existing_df, spark.range(800, 1_000).union(spark.range(1)), "id"
        ).count()
        == 201
    )
    assert filter_to_batch_periods(existing_df, spark.range(0), "id").count() == 0


def test_surrogate_keys_are_unique_above_existing_max_and_independent_of_partitioning(
    spark, scattered
):
    def assign_keys(session, num_partitions):
        df = session.range(200_000, numPartitions=num_partitions)
        return collect_sorted(
            df.withColumn(
                "new",
                generate_surrogate_key(
                    ["id"], session.range(5_000_000_000, 5_000_000_002)
                ),
            )
        )

    keyed_rows = assign_keys(spark, 1)
    assert keyed_rows == assign_keys(scattered, 13)
    assert len({key for _, key in keyed_rows}) == len(keyed_rows)
    assert 5_000_000_001 < min(key for _, key in keyed_rows)


def test_gate_raises_on_first_failed_rule_and_report_lists_all_rules(spark):
    df = make_df(spark, "units int", [(0,), (0,)])
    rules = [
        gates.NOT_EMPTY,
        gates.has_column_rule(df, "year"),
        gates.not_all_rows_match_rule("not_all_zero", "units = 0"),
        gates.NO_DUPLICATE_ROWS,
    ]
    report_df = gates.check_rules(df, rules)
    assert collect_sorted(report_df.select("rule_no", "violations")) == [
        (1, 0),
        (2, 1),
        (3, 1),
        (4, 1),
    ]
    with pytest.raises(gates.GateError, match="rows failed has_year_column"):
        gates.enforce_rules(report_df, "rows")
    with pytest.raises(gates.GateError, match="has_year_column"):
        gates.require_columns(df, ["units", "year"], "rows")
    gates.enforce_rules(
        gates.check_rules(make_df(spark, "units int", [(0,), (None,)]), rules[2:]),
        "rows",
    )


def test_fill_backward_crosses_block_boundaries_for_hot_key(scattered):
    non_null_positions = {("hot", 3), ("hot", 700), ("hot", 701), ("cold", 2)}
    row_counts = {"cold": 5, "hot": 900, "unmarked": 3}
    rows = [
        (key, i, i if (key, i) in non_null_positions else None)
        for key in row_counts
        for i in range(row_counts[key])
    ]
    expected = [
        (
            key,
            i,
            min(
                (
                    pos
                    for other_key, pos in non_null_positions
                    if other_key == key and pos >= i
                ),
                default=None,
            ),
        )
        for key, i, _ in rows
    ]
    filled_df = fill_backward(
        make_df(scattered, "key string, at int, mark int", rows), "key", ["at"], "mark"
    )
    assert collect_sorted(filled_df) == expected


@pytest.mark.parametrize("alpha", [0.001, 0.3, 0.99])
def test_blockwise_exponential_smoothing_matches_sequential_recurrence(
    scattered, alpha
):
    rng = random.Random(4)
    values_by_key = {
        "noisy": [rng.uniform(-100, 100) for _ in range(1_500)],
        "spike": [1e200] + [1.0] * 1_499,
        "flat": [0.1] * 400,
        "single": [7.0],
    }
    rows, expected = [], []
    for key, values in values_by_key.items():
        smoothed_values = accumulate(
            values, lambda smoothed, value: alpha * value + (1 - alpha) * smoothed
        )
        for step, (value, smoothed) in enumerate(zip(values, smoothed_values)):
            rows.append(
                (key, day("2000-01-01") + timedelta(step + 900 * (step > 500)), value)
            )
            expected.append((*rows[-1], smoothed))

    series_df = make_df(scattered, "key string, at date, value double", rows)
    result = collect_sorted(
        smooth_exponentially(series_df, "key", "at", "value", alpha)
    )
    assert_close(result, expected)
    assert {row[3] for row in result if row[0] == "flat"} == {0.1}


def test_connected_components_handles_chains_stars_and_self_loops_across_partitions(
    scattered,
):
    rng = random.Random(5)
    chain = rng.sample(range(-300, 0), 300)
    edges = [*pairwise(chain), *((1_000, leaf) for leaf in range(500, 700))]
    edges += [(5_000, 5_000), (2**62, -(2**62))]
    edges += [(rng.randrange(400), rng.randrange(400)) for _ in range(220)] * 2
    rng.shuffle(edges)

    nodes_by_component = defaultdict(set)
    labels = collect_sorted(
        connected_components(
            make_df(scattered, "a bigint, b bigint", edges), edges_per_chunk=1
        )
    )
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == brute_force.components(
        edges
    )
    assert len(labels) == sum(map(len, nodes_by_component.values()))


@pytest.mark.parametrize(("crowded_bucket", "is_refined"), [(300, False), (6, True)])
def test_fuzzy_match_agrees_with_brute_force(spark, crowded_bucket, is_refined):
    rng = random.Random(6)
    alphabet = "ab \N{AUTOMOBILE}"

    def make_random_string(length):
        return "".join(rng.choices(alphabet, k=length))

    def add_typos(name):
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + make_random_string(rng.randrange(2))
                + name[pos + rng.randrange(2) :]
            )
        return name

    names = [make_random_string(rng.randrange(16)) for _ in range(90)]
    names += [
        f"one long and common beginning {make_random_string(5)}" for _ in range(60)
    ]
    candidates = [(i, rng.choice("xy"), name) for i, name in enumerate(names)]
    queries = [
        (i, scope, add_typos(name)) for i, (_, scope, name) in enumerate(candidates * 2)
    ]
    # Give each of these candidates its own scope so that another candidate cannot mask a missed match.
    isolated_candidates = [
        (1_000 + i, str(i), make_random_string(i % 14)) for i in range(300)
    ]
    candidates += isolated_candidates
    queries += [
        (candidate_id, scope, add_typos(name))
        for candidate_id, scope, name in isolated_candidates
    ]

    schema = "id bigint, scope string, name string"
    matches_df = fuzzy_match_names(
        make_df(spark, schema, queries),
        make_df(spark, schema, candidates),
        crowded_bucket,
    )
    actual = {
        query_id: (distance, matched_id)
        for query_id, matched_id, distance in collect_sorted(matches_df)
    }
    assert actual == brute_force.find_closest_matches(queries, candidates)
    assert (
        any("crowded-queries" in path for path in matches_df.inputFiles()) == is_refined
    )


def test_raking_converges_on_sparsely_connected_table(spark):
    rng = random.Random(7)
    chain_cells = [
        (entity, 2 * entity + offset, rng.randint(1, 900))
        for entity in range(8)
        for offset in (0, 1, 3)
    ]
    disconnected_cells = [(20, 40, 5), (20, 43, 50), (21, 40, 1), (21, 41, 3)]
    cells_df = make_df(
        spark, "entity int, period int, units bigint", chain_cells + disconnected_cells
    )
    gaps_df = estimate_gaps(cells_df, "entity", "period", "units")
    assert_close(
        collect_sorted(gaps_df),
        brute_force.estimate_gaps_by_raking(
            chain_cells + disconnected_cells, sweeps=100_000
        ),
        tolerance=1e-7,
    )


def test_raking_recovers_factors_spanning_orders_of_magnitude_on_long_chain(scattered):
    rng = random.Random(10)
    entity_factors = [10 ** rng.uniform(0, 5) for _ in range(70)]
    period_factors = [10 ** rng.uniform(0, 3) for _ in range(142)]

    def make_cells(*offsets):
        keys = [
            (entity, 2 * entity + offset) for entity in range(70) for offset in offsets
        ]
        return [
            (entity, period, entity_factors[entity] * period_factors[period])
            for entity, period in keys
        ]

    observed_df = make_df(
        scattered, "entity int, period int, units double", make_cells(0, 1, 3)
    )
    gaps_df = estimate_gaps(observed_df, "entity", "period", "units")
    # The last entity's gap cannot be estimated because no other entity has an observation in that period.
    assert_close(collect_sorted(gaps_df), make_cells(2)[:-1], tolerance=1e-7)


def test_k_means_reseeds_initially_empty_clusters(spark):
    centroids = [(0.0, 0.0), (0.0, 10.0), (10.0, 0.0)]
    points_df = make_df(
        spark,
        "x double, y double",
        [(x + offset, y) for x, y in centroids for offset in (-1, 1)],
    )
    assignments = collect_sorted(
        k_means(points_df, ["x", "y"], lit(0), 3).select("cluster", "distance")
    )
    assert assignments == [(cluster, 1.0) for cluster in (0, 0, 1, 1, 2, 2)]


def test_k_means_terminates_with_fewer_points_than_clusters(spark):
    points_df = make_df(spark, "x double", [(0.1,)] * 3)
    assert_close(
        collect_sorted(k_means(points_df, ["x"], lit(2), 4)), [(0.1, 2, 0.0)] * 3
    )


def test_least_squares_returns_null_when_solution_is_not_unique(spark):
    rng = random.Random(8)
    samples = [(rng.random(), rng.random(), rng.random()) for _ in range(30)]
    groups = {
        "plain": [(3 + 2 * a - b + noise, a, 1e3 + b) for noise, a, b in samples],
        "flat target": [(0.1, a, b) for _, a, b in samples],
        "flat predictor": [(noise, a, 0.1) for noise, a, _ in samples],
        "collinear": [(noise, a, 0.3 * a + 0.7) for noise, a, _ in samples],
    }
    rows = [(key, *point) for key, points in groups.items() for point in points]
    df = make_df(spark, "key string, y double, a double, b double", rows)
    fits_df = fit_least_squares(df, "key", "y", ["a", "b"])
    expected = [
        (key, 30, *brute_force.solve_least_squares(points))
        for key, points in groups.items()
    ]
    assert_close(collect_sorted(fits_df), expected)


def test_fuzzy_match_agrees_with_brute_force_for_long_common_prefix_and_suffix(spark):
    rng = random.Random(8)
    prefix = (
        "Grand Touring Limited Edition with the extended wheelbase and the towing kit "
    )
    suffix = " hybrid"
    candidates = [(i, "x", f"{prefix}{i * 37}{suffix}") for i in range(250)] + [
        (999, "x", "other")
    ]

    def add_typos(name):
        for _ in range(rng.randrange(4)):
            pos = rng.choice(
                [rng.randint(0, len(name)), len(prefix) + rng.randint(-2, 6)]
            )
            name = (
                name[:pos] + rng.choice(["", "7", " "]) + name[pos + rng.randrange(2) :]
            )
        return name

    queries = [
        (candidate_id, scope, add_typos(name))
        for candidate_id, scope, name in candidates
    ]
    schema = "id bigint, scope string, name string"
    queries_df = make_df(spark, schema, queries)
    candidates_df = make_df(spark, schema, candidates)
    best_matches_df = (
        queries_df.join(candidates_df.toDF("matched_id", "scope", "other"), "scope")
        .withColumn("distance", levenshtein("name", "other", 2))
        .filter("distance >= 0")
        .groupBy("id")
        .agg(F.min(struct("distance", "matched_id")).alias("best"))
    )
    expected = collect_sorted(
        best_matches_df.select("id", "best.matched_id", "best.distance")
    )
    assert (
        collect_sorted(fuzzy_match_names(queries_df, candidates_df, crowded_bucket=12))
        == expected
    )


def test_k_means_raises_when_not_converged(spark):
    points_df = spark.range(100).selectExpr("double(id * id) AS x", "id")
    with pytest.raises(RuntimeError, match="not settled after 1 passes"):
        k_means(points_df, ["x"], col("id") % 2, k=2, max_passes=1)
