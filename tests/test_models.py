"""Tests that compare model fits with brute-force references and evaluate trained models on held-out data."""

import json
import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from forecourt import Lake
from forecourt.definitions import read_sql_definition
from forecourt.operators.word_model import NaiveBayesModel
from forecourt.plans.models import recalls, sales
from tests import brute_force
from tests.support import (
    TABLE_SCHEMAS,
    assert_close,
    make_df,
    parse_utc,
    read_latest_output,
    collect_sorted,
    run_sql,
)

DATA_DIR_FIXTURES = ["odd_dir", "sample_dir", "empty_dir"]
SALES_SUBQUERY = f"({read_sql_definition('named_sales')})"
OBSERVATIONS_SUBQUERY = f"({read_sql_definition('named_observations')})"


@pytest.fixture(scope="module")
def past_dir(tmp_path_factory, sample_dir):
    """Return a directory of the sample tables, reordered and with sales and recall facts limited to before 2024."""
    cutoff_clauses = {
        "fact_sales": "SEMI JOIN (FROM dim_date WHERE year(full_date) < 2024) USING (date_id)",
        "fact_recalls": "WHERE year BETWEEN 1 AND 2023",
    }
    output_dir = tmp_path_factory.mktemp("past")
    for table_name in TABLE_SCHEMAS:
        table = run_sql(
            sample_dir,
            f"FROM {table_name} {cutoff_clauses.get(table_name, '')} ORDER BY ALL DESC",
        )
        pq.write_table(table, Path(output_dir, f"{table_name}.parquet"))
    return str(output_dir)


def quality(lake, model_name):
    return read_latest_output(lake, f"models/{model_name}_quality").first()


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_imputed_months_match_reference_proportional_fitting(request, spark, data):
    data_dir = request.getfixturevalue(data)
    sql = f"""SELECT vehicle_id, month_start - DATE '1970-01-01', sum(units_sold)::DOUBLE
              FROM {SALES_SUBQUERY} GROUP BY ALL"""
    cells = collect_sorted(run_sql(data_dir, sql))
    positive_cells = [cell for cell in cells if cell[2] > 0]
    reported_keys = {cell[:2] for cell in cells}
    gaps = brute_force.estimate_gaps_by_raking(positive_cells) if positive_cells else []

    imputed_df = sales.sales_gap_imputation(spark, data_dir)
    imputed_df = imputed_df.selectExpr(
        "vehicle_id", "unix_date(month_start)", "estimated_units"
    )
    assert_close(
        collect_sorted(imputed_df),
        [gap for gap in gaps if gap[:2] not in reported_keys],
        tolerance=1e-8,
    )


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_regressions_match_numpy(request, spark, data):
    data_dir = request.getfixturevalue(data)
    last_values_sql = ", ".join(
        f"arg_max(value, full_date) FILTER (series_id = '{series_id}')"
        for series_id in sales.PREDICTOR_SERIES
    )
    sql = f"""SELECT make, list([target] || predictors)
              FROM (SELECT make, month_start, avg(units_sold) AS target FROM {SALES_SUBQUERY} GROUP BY ALL)
              JOIN (SELECT month_start + INTERVAL 1 MONTH AS month_start, [{last_values_sql}] AS predictors
                    FROM {OBSERVATIONS_SUBQUERY} GROUP BY 1) USING (month_start)
              WHERE make IS NOT NULL AND list_count(predictors) = 3 GROUP BY make HAVING count(*) >= 36"""
    points_per_make = collect_sorted(run_sql(data_dir, sql))
    expected = [
        (make, len(points), *brute_force.solve_least_squares(points))
        for make, points in points_per_make
    ]
    assert expected or data == "empty_dir"
    assert_close(
        collect_sorted(sales.make_macro_regression(spark, data_dir)),
        expected,
        tolerance=1e-8,
    )


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_vehicles_with_december_sales_get_twelve_finite_non_negative_forecasts(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    sql = f"""SELECT vehicle_id, month_start, sum(units_sold)::BIGINT
              FROM (SELECT DISTINCT vehicle_id, make_date(2024, unnest(range(1, 13)), 1) AS month_start
                    FROM {SALES_SUBQUERY} WHERE strftime(full_date, '%Y-%m') = '2023-12')
              LEFT JOIN {SALES_SUBQUERY} USING (vehicle_id, month_start) GROUP BY ALL"""
    forecasts = collect_sorted(sales.vehicle_sales_forecast(spark, data_dir))
    assert [(*row[:2], row[3]) for row in forecasts] == collect_sorted(
        run_sql(data_dir, sql)
    )
    assert all(0 <= row[2] < math.inf for row in forecasts)


def test_forecasts_beat_naive_baseline_without_data_leakage(
    spark, sample_dir, past_dir, lake
):
    forecasts = collect_sorted(
        sales.vehicle_sales_forecast(spark, sample_dir, lake.root)
    )
    sql = f"""SELECT vehicle_id, sum(units_sold)::BIGINT
              FROM {SALES_SUBQUERY} WHERE month_start = '2023-12-01' GROUP BY ALL"""
    december_units = dict(collect_sorted(run_sql(sample_dir, sql)))
    holdout_rows = [row for row in forecasts if row[3] is not None]
    forecast_mae = np.mean(
        [abs(actual - forecast) for _, _, forecast, actual in holdout_rows]
    )
    baseline_mae = np.mean(
        [
            abs(actual - december_units[vehicle_id])
            for vehicle_id, _, _, actual in holdout_rows
        ]
    )

    assert forecast_mae < 0.6 * baseline_mae
    reported_metrics = tuple(quality(lake, "sales_forecast"))
    assert reported_metrics == pytest.approx(
        (len(holdout_rows), forecast_mae, baseline_mae)
    )
    history_only_forecasts_df = sales.vehicle_sales_forecast(spark, past_dir).drop(
        "actual_units"
    )
    assert collect_sorted(history_only_forecasts_df) == [row[:3] for row in forecasts]


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_season_segments_converge_with_low_within_cluster_variance(
    request, spark, lake, data
):
    data_dir = request.getfixturevalue(data)
    sql = f"""SELECT vehicle_id, list(units ORDER BY month)
              FROM (SELECT vehicle_id, month(full_date) AS month, avg(units_sold) AS units
                    FROM {SALES_SUBQUERY} WHERE units_sold > 0 GROUP BY ALL)
              GROUP BY ALL HAVING count(*) = 12"""
    expected_ids, monthly_means = zip(*collect_sorted(run_sql(data_dir, sql)))
    profiles = np.array(monthly_means) / np.sum(monthly_means, axis=1, keepdims=True)
    result = collect_sorted(sales.vehicle_season_segments(spark, data_dir, lake.root))
    vehicle_ids, segments, distances, peak_months = map(np.array, zip(*result))
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)

    assert (
        tuple(vehicle_ids) == expected_ids
        and (peak_months == profiles.argmax(axis=1) + 1).all()
    )
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(vehicle_ids)), segments]
    )
    assert (centroid_distances.argmin(axis=1) == segments).mean() >= 0.99
    assert (distances**2).sum() <= 0.55 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    published_profiles = collect_sorted(
        read_latest_output(lake, "models/season_profiles")
    )
    assert np.array(published_profiles)[:, 2:] == pytest.approx(centroids)


def test_season_segments_are_empty_without_sales(spark, empty_dir):
    assert sales.vehicle_season_segments(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])
def test_risk_model_scores_every_vehicle_sold_in_previous_year(request, spark, data):
    data_dir = request.getfixturevalue(data)
    sql = """SELECT DISTINCT vehicle_id, vehicle_id IN (SELECT vehicle_id FROM fact_recalls WHERE year = 2024)
             FROM fact_sales JOIN dim_date USING (date_id) WHERE year(full_date) = 2023"""
    predictions = collect_sorted(recalls.recall_risk_model(spark, data_dir))
    assert [
        (vehicle_id, recalled) for vehicle_id, _, recalled in predictions
    ] == collect_sorted(run_sql(data_dir, sql))
    assert all(0 <= risk_score <= 1 for _, risk_score, _ in predictions)


def test_risk_model_exceeds_auc_threshold_without_data_leakage(
    spark, sample_dir, past_dir, lake
):
    predictions = collect_sorted(
        recalls.recall_risk_model(spark, sample_dir, lake.root)
    )
    _, risk_scores, recalled = map(np.array, zip(*predictions))
    auc = (np.sign(risk_scores[recalled, None] - risk_scores[~recalled]).mean() + 1) / 2

    assert auc > 0.66
    assert quality(lake, "recall_risk").area_under_roc == pytest.approx(auc, abs=0.005)
    history_only_scores_df = recalls.recall_risk_model(spark, past_dir).drop("recalled")
    assert_close(
        collect_sorted(history_only_scores_df),
        [row[:2] for row in predictions],
        tolerance=1e-7,
    )
    examples_df = recalls.build_risk_examples(Lake.open(spark, sample_dir), 2025)
    assert (
        not PipelineModel.load(lake.latest_output("models/recall_risk"))
        .transform(examples_df)
        .isEmpty()
    )


def test_component_classifier_exceeds_accuracy_threshold_on_test_split(
    spark, sample_dir, lake
):
    predictions = collect_sorted(
        recalls.recall_component_classifier(spark, sample_dir, lake.root)
    )
    sql = f"""SELECT recall_id, min(nullif(component, '')) FROM ({read_sql_definition("record_columns")})
              WHERE recall_id <> '' AND summary <> '' GROUP BY 1"""
    accuracy = np.mean(
        [
            label == predicted
            for _, split, label, predicted in predictions
            if split == "test"
        ]
    )

    assert [(row[0], row[2]) for row in predictions] == collect_sorted(
        run_sql(sample_dir, sql)
    )
    assert accuracy > 0.7
    assert quality(lake, "recall_component").accuracy == pytest.approx(accuracy)


def make_recall_summary_tables(tables, *records):
    """Create input tables with one JSON file of synthetic `(recall id, summary, component)` records."""
    json_records = [
        dict(zip(("Recall_ID", "Summary", "Component"), record)) for record in records
    ]
    return tables(
        record_files=[
            ("a.json", parse_utc("2025-01-01T00:00"), json.dumps(json_records))
        ]
    )


def test_classifier_fits_only_on_training_split_and_can_be_reloaded(
    spark, tables, lake
):
    data_dir = make_recall_summary_tables(
        tables,
        ("R3", "The brake hose leaks", "Brakes"),
        ("R3", "The brake pedal sticks", None),
        ("R4", "The LAMP flickers", " Lights "),
        ("R5", "Brake pads crack", "Brakes"),
        ("R6", " ", "Lights"),
        ("R7", "?! 42", ""),
        ("R0", "A lamp is dark", "Wiring"),
    )
    assert collect_sorted(
        recalls.recall_component_classifier(spark, data_dir, lake.root)
    ) == [
        ("R0", "test", "Wiring", "Lights"),
        ("R3", "train", "Brakes", "Brakes"),
        ("R4", "train", "Lights", "Lights"),
        ("R5", "train", "Brakes", "Brakes"),
        ("R7", "unlabelled", None, "Brakes"),
    ]
    model = NaiveBayesModel.load(spark, lake.latest_output("models/recall_component"))
    assert (
        model.predict(make_df(spark, "text string", [("lamp",)])).first().predicted
        == "Lights"
    )


@pytest.mark.parametrize(("recall_id", "predicted"), [("R1", None), ("R9", "Brakes")])
def test_classifier_handles_zero_or_one_training_row(
    spark, tables, recall_id, predicted
):
    result_df = recalls.recall_component_classifier(
        spark, make_recall_summary_tables(tables, (recall_id, "42", "Brakes"))
    )
    assert collect_sorted(result_df.select("predicted")) == [(predicted,)]


def test_naive_bayes_supports_twenty_thousand_labels(spark, lake_dir):
    unique_token_expr = "translate(string(id), '0123456789', 'abcdefghij')"
    examples_df = spark.range(20_000).selectExpr(
        f"'the ' || {unique_token_expr} AS text", "string(id) AS label"
    )
    predictions_df = NaiveBayesModel.fit(examples_df, lake_dir).predict(
        examples_df.filter("label LIKE '%777'")
    )
    assert [
        label
        for _, label, predicted in collect_sorted(predictions_df)
        if label != predicted
    ] == []


def test_risk_examples_cover_requested_training_years(spark, sample_dir):
    examples_df = recalls.build_risk_examples(
        Lake.open(spark, sample_dir), 2024, training_years=7
    )
    assert collect_sorted(examples_df.select("outlook").distinct()) == [
        (year,) for year in range(2017, 2025)
    ]
