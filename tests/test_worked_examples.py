"""Tests for reports and audits using small synthetic inputs and hand-calculated expected results."""

import json
import math
from datetime import date

import pytest

from forecourt.catalog import discover_jobs
from tests.odd_tables import RECALL, payload
from tests.support import assert_close, day, parse_utc, collect_sorted

JOBS = discover_jobs()
VEHICLES = [
    (1, "Acme", "Bolt"),
    (2, "Acme", "Cub"),
    (3, "Zeta", "Arc"),
    (4, "Acme", "Dart"),
    (5, "Acme", "Ace"),
]
SERIES = {"JOBLESS": 1, "OUTPUT": 2}
NOON = parse_utc("2025-01-05T12:00")


def month(date_str):
    return day(date_str if len(date_str) == 10 else f"{date_str}-01")


def make_star_schema(sales=(), macro=()):
    """Build dimension and fact rows from sales `(date, vehicle id, units)` and observations `(date, series, value)`."""
    dates = {month(date_str) for date_str, _, _ in (*sales, *macro)}
    return {
        "dim_date": [(dt.toordinal(), dt, dt.year, dt.month, None) for dt in dates],
        "dim_vehicle": VEHICLES,
        "dim_indicator": [
            (indicator_id, name) for name, indicator_id in SERIES.items()
        ],
        "fact_sales": [
            (i, month(date_str).toordinal(), *rest)
            for i, (date_str, *rest) in enumerate(sales)
        ],
        "fact_macro": [
            (i, month(date_str).toordinal(), SERIES[name], value)
            for i, (date_str, name, value) in enumerate(macro)
        ],
    }


@pytest.fixture
def check(spark, tables):
    def assert_job_output(job_name, input_tables, *expected):
        assert_close(
            collect_sorted(JOBS[job_name](spark, tables(**input_tables))), expected
        )

    return assert_job_output


def test_market_share_ranks_ties_equally_and_is_null_for_zero_net_sales(check):
    sales = [
        ("2020-01", 1, 20),
        ("2020-01", 2, 10),
        ("2020-01", 3, 10),
        ("2021-01", 1, 5),
        ("2021-01", 3, 5),
    ]
    check(
        "make_market_share",
        make_star_schema([*sales, ("2021-02", 1, 4), ("2021-02", 3, -4)]),
        (month("2020-01"), "Acme", 30, 0.75, 1, None),
        (month("2020-01"), "Zeta", 10, 0.25, 2, None),
        (month("2021-01"), "Acme", 5, 0.5, 1, 0.75),
        (month("2021-01"), "Zeta", 5, 0.5, 1, 0.25),
        (month("2021-02"), "Acme", 4, None, 1, None),
        (month("2021-02"), "Zeta", -4, None, 2, None),
    )


def test_top_models_break_ties_by_name_and_compute_share_over_all_models(check):
    check(
        "top_models_by_make_year",
        make_star_schema(
            [
                ("2020-01", 1, 1),
                ("2020-02", 1, 1),
                ("2020-01", 2, 5),
                ("2020-01", 4, 1),
                ("2020-01", 5, 2),
            ]
        ),
        (2020, "Acme", 1, "Cub", 5, 0.5),
        (2020, "Acme", 2, "Ace", 2, 0.2),
        (2020, "Acme", 3, "Bolt", 2, 0.2),
    )


def test_missing_months_do_not_extend_trailing_12_month_window(check):
    check(
        "vehicle_sales_growth",
        make_star_schema(
            [
                ("2020-02", 1, 10),
                ("2020-03", 1, 0),
                ("2021-02", 1, 15),
                ("2021-03", 1, 7),
            ]
        ),
        (1, month("2020-02"), 10, 10, 10, None, None),
        (1, month("2020-03"), 0, 10, 10, None, None),
        (1, month("2021-02"), 15, 15, 15, 10, 0.5),
        (1, month("2021-03"), 7, 22, 22, 0, None),
    )


def test_outliers_exceed_six_median_absolute_deviations(check):
    monthly_units = [9, 9, 9, 9, 10, 10, 10, 11, 11, 11, 16, 17]
    sales = [
        (f"2020-{i:02}", vehicle_id, units)
        for vehicle_id in (1, 2)
        for i, units in enumerate(monthly_units, start=1)
    ]
    check(
        "sales_outlier_months",
        make_star_schema(sales[:12] + sales[13:]),
        (11, 1, month("2020-12"), 17, 10.0, 1.0),
    )


def test_monthly_panel_forward_fills_to_latest_month_of_any_series(check):
    macro = [
        ("2020-01-05", "OUTPUT", 1.0),
        ("2020-01-20", "OUTPUT", 2.0),
        ("2020-02", "OUTPUT", math.nan),
    ]
    check(
        "macro_monthly_panel",
        make_star_schema(macro=[*macro, ("2020-03", "JOBLESS", 4.0)]),
        ("JOBLESS", month("2020-03"), 4.0, month("2020-03"), 1),
        ("OUTPUT", month("2020-01"), 2.0, day("2020-01-20"), 2),
        ("OUTPUT", month("2020-02"), 2.0, day("2020-01-20"), 0),
        ("OUTPUT", month("2020-03"), 2.0, day("2020-01-20"), 0),
    )


def test_year_over_year_lookup_has_six_day_lookback_tolerance(check):
    check(
        "indicator_changes",
        make_star_schema(
            macro=[
                ("2019-02-22", "OUTPUT", -50.0),
                ("2020-02-29", "OUTPUT", 0.0),
                ("2020-03-01", "OUTPUT", 5.0),
            ]
        ),
        ("OUTPUT", day("2019-02-22"), -50.0, None, None, None, None),
        ("OUTPUT", day("2020-02-29"), 0.0, -50.0, -50.0, 100.0, 100.0),
        ("OUTPUT", day("2020-03-01"), 5.0, 0.0, None, None, None),
    )


def test_sales_join_indicators_as_of_sale_date(check):
    macro = [
        ("2020-01-01", "JOBLESS", 3.0),
        ("2020-01-02", "JOBLESS", 4.0),
        ("2020-02", "JOBLESS", None),
    ]
    check(
        "sales_macro_extract",
        make_star_schema(
            [("2020-01", 1, 5), ("2020-02", 99, None)],
            [*macro, ("2020-01-15", "OUTPUT", 9.0)],
        ),
        (0, month("2020-01"), "Acme", "Bolt", 5, 3.0, None, None, None, None),
        (1, month("2020-02"), None, None, None, 4.0, None, None, 9.0, None),
    )


def test_lagged_correlation_detects_series_leading_sales_by_one_month(check):
    months = [str(date(2020 + i // 12, i % 12 + 1, 1)) for i in range(25)]
    sales = [(date_str, 1, 10 + i % 2) for i, date_str in enumerate(months)]
    macro = [
        (date_str, "OUTPUT", float((i + 1) % 2)) for i, date_str in enumerate(months)
    ]
    check(
        "sales_leading_indicators",
        make_star_schema(sales, macro),
        ("OUTPUT", 0, 25, -1.0),
        ("OUTPUT", 1, 24, 1.0),
    )


def test_recall_month_is_excluded_from_before_and_after_windows(check):
    sales = [
        ("2020-01", 1, 99),
        ("2020-02", 1, 30),
        ("2020-04", 1, 10),
        ("2020-05", 1, 99),
        ("2020-08", 1, 5),
    ]
    staged_recalls = [
        ("Acme", model, "R1", 2020, day(date_str))
        for model in ("Bolt", "New")
        for date_str in ("2020-05-31", "2020-07-01")
    ]
    check(
        "recall_sales_impact",
        make_star_schema(sales) | {"stg_recalls": staged_recalls},
        ("Acme", "Bolt", "R1", day("2020-05-31"), 2, 1, 20.0, 5.0, 0.25),
        ("Acme", "New", "R1", day("2020-05-31"), 0, 0, None, None, None),
    )


def test_snapshot_diff_compares_minimum_values_numerically(check):
    old_csv = "Make,Model,Jan-20,Feb-20\nA,a,12,1\nB,b,5,"
    new_csv = "Make,Model,Jan-20,Mar-20\nA,a,12.0,2\nB,b,7,\nB,b,6,"
    check(
        "sales_snapshot_diff",
        {"sheet_files": [("1/a.csv", NOON, old_csv), ("2/a.csv", NOON, new_csv)]},
        (month("2020-01"), "B", "b", 5.0, 6.0, "RESTATED"),
        (month("2020-02"), "A", "a", 1.0, None, "REMOVED"),
        (month("2020-03"), "A", "a", None, 2.0, "ADDED"),
    )


def test_cells_are_classified_by_first_matching_rule(check):
    input_tables = {
        "sheet_files": [
            (
                "1/a.csv",
                NOON,
                "Make,Model,janv-20,Total\nA,a,1,9\nA,a,1.0\nN/A,a,x\nA,a,\nA,a,12d",
            )
        ]
    }
    check(
        "sales_cleaning_counts",
        input_tables,
        ("1", "Total", None, 5, 5, 0, 0, 0, 0, 0),
        ("1", "janv-20", month("2020-01"), 5, 0, 1, 1, 1, 1, 1),
    )
    check(
        "sales_rejected_cells",
        input_tables,
        ("1/a.csv", 3, "janv-20", None, "a", "x", "missing_name"),
        ("1/a.csv", 5, "janv-20", "A", "a", "12d", "bad_units"),
    )


def test_reverting_to_an_earlier_value_creates_a_new_version(check):
    values = enumerate(["1", "1.0", "2", ".", "1"], start=1)
    responses = [
        (i, "A", parse_utc(f"2025-01-0{i}T12:00"), 200, payload(("2020-01-01", value)))
        for i, value in values
    ]
    check(
        "series_revision_history",
        {"series_responses": responses},
        ("A", month("2020-01"), 1, 1.0, day("2025-01-01"), day("2025-01-03")),
        ("A", month("2020-01"), 2, 2.0, day("2025-01-03"), day("2025-01-05")),
        ("A", month("2020-01"), 3, 1.0, day("2025-01-05"), None),
    )


def test_series_audits_report_cleaning_counts_and_freshness_per_layer(check):
    response_body = payload(
        ("2020-02-30", "."),
        ("2020-04-01", "."),
        ("2020-03-01", "1"),
        ("2020-03-01", "1"),
    )
    input_tables = make_star_schema(macro=[("2020-01", "OUTPUT", 1.0)]) | {
        "series_responses": [(1, "OUTPUT", NOON, 200, response_body)],
        "stg_series": [
            (month("2020-02"), "OUTPUT", 1.0, 2020, 2),
            (month("2020-05"), "OUTPUT", None, 2020, 5),
        ],
    }
    check("series_cleaning_counts", input_tables, ("OUTPUT", 4, 1, 1, 2))
    check(
        "series_freshness",
        input_tables,
        ("OUTPUT", month("2020-03"), month("2020-02"), month("2020-01"), 60),
    )


def test_fact_reconciles_if_any_staged_value_matches(check):
    model_units = [
        ("Bolt", 1),
        ("Bolt", 2),
        ("Cub", None),
        ("Dart", 3),
        ("New", 4),
        (None, 5),
    ]
    staged_sales = [
        (month("2020-01"), "Acme", model, units, 2020, 1)
        for model, units in model_units
    ]
    warehouse = make_star_schema(
        [
            ("2020-01", 1, 2),
            ("2020-01", 2, None),
            ("2020-01", 4, 9),
            ("2020-01", 3, 1),
            ("2020-01", 5, 1),
        ]
    )
    check(
        "staging_warehouse_reconcile",
        warehouse | {"stg_sales": staged_sales},
        (month("2020-01"), 4, 5, 1, 2, 1, 1),
    )


def test_spelling_with_most_facts_is_canonical(check):
    spellings = [
        (1, "ÉCLAIR", "Bolt-X "),
        (2, "Éclair", "bolt  x"),
        (3, "Eclair", "bolt x"),
        (4, None, "a"),
        (5, None, "a"),
    ]
    check(
        "vehicle_name_standardize",
        make_star_schema([("2020-01", 2, 0)]) | {"dim_vehicle": spellings},
        (1, 2, "Éclair", "bolt  x", 2),
        (2, 2, "Éclair", "bolt  x", 2),
        (3, 3, "Eclair", "bolt x", 1),
        (4, 4, None, "a", 1),
        (5, 5, None, "a", 1),
    )


def test_orphan_id_is_reported_once_with_fact_count(check):
    input_tables = make_star_schema(
        [("2020-01", 1, 1), ("2020-01", 99, 1), ("2020-02", 99, 1)]
    )
    check("warehouse_orphan_ids", input_tables, ("fact_sales", "dim_vehicle", 99, 2))


def test_recall_consolidation_uses_latest_non_null_value_per_field(check):
    manufacturer = {
        "Manufacturer": {"Name": " Acme Works ", "Site": {"Country": "Valdoré"}}
    }
    old_records = [
        {
            **RECALL,
            **manufacturer,
            "Summary": "old",
            "Units_Affected": " 12 ",
            "Remedy": {"Action": "tighten"},
        }
    ]
    new_records = [
        {
            **RECALL,
            **manufacturer,
            "Summary": summary,
            "Component": 7,
            "Units_Affected": "many",
        }
        for summary in ("b", "a", " ")
    ]
    input_tables = {
        "record_files": [
            ("a.json", NOON, json.dumps(old_records)),
            ("b.json", parse_utc("2025-02-01T00:00"), json.dumps(new_records)),
        ]
    }
    seen_dates = (NOON.date(), day("2025-02-01"))

    check(
        "recall_snapshot_consolidate",
        input_tables,
        ("Acme", "Bolt", "R1", *seen_dates, 2, "Brakes", "a", "tighten", 12.0, None),
    )
    check(
        "manufacturer_directory",
        input_tables,
        ("Acme Works", "Valdoré", 1, 1, *seen_dates),
    )
