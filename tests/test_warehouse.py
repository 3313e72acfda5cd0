"""Tests for the tables that warehouse jobs write, with brute-force checks of vehicle matching and clustering."""

from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter

from forecourt import Lake
from forecourt.plans.warehouse import vehicles
from forecourt.sources.folders import SUCCESS_MARKER_SETTING
from forecourt.warehouse import star
from forecourt.warehouse.loading import load_staged, load_star_schema, upsert_facts
from tests import brute_force
from tests.odd_tables import payload
from tests.support import (
    assert_close,
    day,
    get_file_mtimes,
    make_df,
    sort_rows,
    collect_sorted,
    run_sql,
)


def test_loads_preserve_existing_rows_assign_higher_ids_and_are_idempotent(
    spark, odd_dir, lake_dir
):
    source_lake = Lake.open(spark, odd_dir)
    lake = Lake.open(spark, odd_dir, lake_dir)
    load_staged(lake, *star.FACTS)
    rows_by_table = {
        table.table: collect_sorted(lake.read(table.table))
        for table in (*star.DIMENSIONS, *star.FACTS)
    }
    load_staged(lake, *reversed(star.FACTS))

    for name, rows in rows_by_table.items():
        existing_rows = collect_sorted(source_lake.read(name))
        assert len(rows) > len(existing_rows)
        assert_close(rows[: len(existing_rows)], existing_rows)
        assert_close(collect_sorted(lake.read(name)), rows)


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir", "empty_dir"])
def test_fuzzy_matches_equal_brute_force_pairwise_comparison(request, spark, data):
    data_dir = request.getfixturevalue(data)

    def get_vehicle_ids(table):
        return {
            key
            for (key,) in collect_sorted(
                run_sql(data_dir, f"SELECT vehicle_id FROM {table}")
            )
        }

    sold_ids = get_vehicle_ids("fact_sales")
    recalled_ids = get_vehicle_ids("fact_recalls")
    vehicle_rows = collect_sorted(
        run_sql(
            data_dir, "FROM dim_vehicle WHERE make IS NOT NULL AND model IS NOT NULL"
        )
    )
    model_by_id = {key: model for key, _, model in vehicle_rows}
    normalized_rows = [
        (key, make.lower(), model.lower()) for key, make, model in vehicle_rows
    ]
    unsold_rows = [row for row in normalized_rows if row[0] in recalled_ids - sold_ids]
    best_matches = brute_force.find_closest_matches(
        unsold_rows, [row for row in normalized_rows if row[0] in sold_ids]
    )
    expected = [
        (key, matched_id, model_by_id.get(matched_id), distance)
        for key, _, _ in unsold_rows
        for distance, matched_id in [best_matches.get(key, (None, None))]
    ]
    assert (
        collect_sorted(vehicles.recall_vehicle_fuzzy_match(spark, data_dir)) == expected
    )


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir", "empty_dir"])
def test_vehicle_families_equal_brute_force_connected_components(request, spark, data):
    data_dir = request.getfixturevalue(data)
    facts = collect_sorted(
        run_sql(data_dir, "SELECT vehicle_id, recall_id FROM fact_recalls")
    )
    vehicles_by_recall = defaultdict(set)
    for vehicle_id, recall_id in facts:
        if recall_id is not None:
            vehicles_by_recall[recall_id].add(vehicle_id)

    families = brute_force.components(
        [*vehicles_by_recall.values(), *([vehicle_id] for vehicle_id, _ in facts)]
    )
    expected = [
        (
            vehicle_id,
            min(family),
            len(family),
            sum(vehicle_ids <= family for vehicle_ids in vehicles_by_recall.values()),
        )
        for family in families
        for vehicle_id in family
    ]
    assert collect_sorted(
        vehicles.recall_vehicle_families(spark, data_dir)
    ) == sort_rows(expected)


def test_upsert_writes_only_changed_rows_and_is_visible_only_after_commit(
    spark, lake, monkeypatch
):
    def make_staged_df(*observations):
        return make_df(
            spark,
            "stg_series",
            [
                (day(f"2020-0{month}-01"), "A", value, 2020, month)
                for month, value in observations
            ],
        )

    def read_values():
        return sorted(value for *_, value in collect_sorted(fact_table.read()))

    fact_table = lake.table("fact_macro")
    original_write = DataFrameWriter.parquet
    load_star_schema(lake, {star.MACRO: make_staged_df((1, 1.0), (2, 2.0))})
    initial_mtimes = get_file_mtimes(fact_table.folder)
    with monkeypatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "parquet",
            lambda w, path: original_write(
                w.option(SUCCESS_MARKER_SETTING, "/revision=" not in path), path
            ),
        )
        upsert_facts(lake, star.MACRO, make_staged_df((2, 9.0)))
    assert read_values() == [1.0, 2.0]

    upsert_facts(lake, star.MACRO, make_staged_df((2, 2.1), (3, 3.0)))
    upsert_facts(lake, star.MACRO, make_staged_df((2, 2.2), (3, 3.0)))
    assert initial_mtimes.items() <= get_file_mtimes(fact_table.folder).items()
    assert spark.read.parquet(fact_table.loads()[-1].folder).count() == 1

    max_id = fact_table.greatest("id")
    assert (
        load_star_schema(
            lake, {star.MACRO: make_staged_df((3, 0.0), (4, 4.0))}, [star.MACRO]
        )[star.MACRO]
        .first()
        .id
        > max_id
    )
    fact_table.compact()
    assert read_values() == [1.0, 2.2, 3.0, 4.0]


def test_conforming_remaps_facts_drops_duplicates_and_is_idempotent(
    spark, tables, lake_dir
):
    data_dir = tables(
        dim_vehicle=[
            (1, "Acme", "Bolt X"),
            (2, "ACME", "bolt-x"),
            (3, "acme", "Bolt  X "),
            (4, "Acme", None),
        ],
        fact_sales=[
            (10, 1, 2, 5),
            (11, 1, 1, 6),
            (12, 2, 1, 7),
            (13, 3, 3, 8),
            (14, 3, 2, 9),
            (15, 1, 99, 1),
        ],
        fact_recalls=[(20, 2, None, 2020), (21, 3, None, 2021), (22, 3, "R1", 2021)],
    )
    result_df = vehicles.warehouse_conform_vehicles(spark, data_dir, lake_dir)
    assert collect_sorted(
        result_df.filter("action != 'KEPT'").select("id", "vehicle_id")
    ) == [
        *[(2, None), (3, None)],
        *[(10, None), (13, 1), (14, None)],
        *[(20, 1), (21, None), (22, 1)],
    ]
    conformed_dir = Lake.open(spark, data_dir, lake_dir).latest_output(
        "marts/conformed"
    )
    assert collect_sorted(
        vehicles.warehouse_conform_vehicles(spark, None, conformed_dir)
        .groupBy("action")
        .count()
    ) == [("KEPT", 8)]
