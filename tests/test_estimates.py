"""Tests that sketch-based estimates stay within their error bounds."""

import random
from bisect import bisect_left, bisect_right

import pytest

from forecourt.plans.reports import estimates
from tests.support import day, read_latest_output, collect_sorted, run_sql, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write skewed data with cardinality far beyond sketch capacity and keys above and below the hot-key threshold."""
    rng = random.Random(9)
    models = (
        [str(i) for i in range(65_000)]
        + ["third"] * 33_500
        + ["hot"] * 1_001
        + ["warm"] * 499
    )
    rng.shuffle(models)
    months = [day("2023-12-01"), day("2024-01-01"), day("2024-02-01")]
    rows = [
        (rng.choice(months), "Acme", model, rng.randint(1, 10**6), None, None)
        for model in models
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), stg_sales=rows)


@pytest.fixture(params=["odd_dir", "sample_dir", "empty_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_vehicle_counts_are_within_five_percent(spark, data_dir):
    sql = """SELECT year(sale_date), month(sale_date), count(*), count(DISTINCT (vehicle_make, vehicle_model))
             FROM stg_sales WHERE units_sold > 0 AND COLUMNS('sale_date|vehicle') IS NOT NULL
             GROUP BY ROLLUP (1, 2) HAVING count(*) > 0"""
    approx_rows = collect_sorted(estimates.approx_distinct_vehicles(spark, data_dir))
    exact_rows = collect_sorted(run_sql(data_dir, sql))
    for (*group, approx_count), (*exact_group, exact_count) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert group == exact_group
        assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)


def test_stored_hll_sketches_can_be_merged_across_months(spark, crowded_dir, lake):
    estimates.approx_distinct_vehicles(spark, crowded_dir, lake.root)
    sketches_df = read_latest_output(lake, "marts/vehicle_sketches").filter(
        "month IN (12, 1)"
    )
    sql = "SELECT count(DISTINCT vehicle_model) FROM stg_sales WHERE month(sale_date) IN (12, 1)"
    ((exact_count,),) = collect_sorted(run_sql(crowded_dir, sql))
    (approx_count,) = sketches_df.selectExpr(
        "hll_sketch_estimate(hll_union_agg(sketch))"
    ).first()
    assert approx_count == pytest.approx(exact_count, rel=0.05)


def test_approx_quantiles_are_input_values_within_one_percent_rank_error(
    spark, data_dir
):
    sql = """SELECT vehicle_make, year(sale_date), list(units_sold ORDER BY units_sold)
             FROM stg_sales WHERE COLUMNS('sale_date|make|units') IS NOT NULL GROUP BY ALL"""
    approx_rows = collect_sorted(estimates.approx_units_quantiles(spark, data_dir))
    for row, (make, year, units) in zip(
        approx_rows, collect_sorted(run_sql(data_dir, sql)), strict=True
    ):
        assert (*row[:4], row[7]) == (make, year, len(units), units[0], units[-1])
        for quantile, value in zip((0.5, 0.9, 0.99), row[4:7]):
            assert value in units
            assert bisect_left(units, value) / len(units) <= quantile + 0.01
            assert bisect_right(units, value) / len(units) >= quantile - 0.01


def test_detects_all_hot_keys_and_excludes_infrequent_keys(spark, data_dir):
    sql = """SELECT *, count(*), sum(count(*)) OVER (PARTITION BY name) FROM (
                 SELECT 'stg_sales' AS name, vehicle_make, vehicle_model, NULL AS series_id FROM stg_sales
                 UNION ALL SELECT 'stg_recalls', vehicle_make, vehicle_model, NULL FROM stg_recalls
                 UNION ALL SELECT 'stg_series', NULL, NULL, series_id FROM stg_series
             ) WHERE coalesce(vehicle_make || vehicle_model, series_id) IS NOT NULL GROUP BY 1, 2, 3, 4"""
    exact_counts = {
        row[:4]: (row[4], int(row[5])) for row in collect_sorted(run_sql(data_dir, sql))
    }
    hot_keys = {
        row[:4]: row[4:]
        for row in collect_sorted(estimates.approx_staging_hot_keys(spark, data_dir))
    }

    assert hot_keys.keys() >= {
        key
        for key, (exact_count, total) in exact_counts.items()
        if exact_count >= 0.01 * total
    }
    for key, (approx_count, table_rows) in hot_keys.items():
        exact_count, total = exact_counts[key]
        assert (
            table_rows == total
            and exact_count >= 0.005 * total
            and abs(approx_count - exact_count) <= 0.0025 * total
        )
