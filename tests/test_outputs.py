"""Tests for the side outputs that jobs write to the lake in addition to the DataFrames they return."""

import csv
from pathlib import Path
from urllib.parse import urlparse

from forecourt.plans.feeds import recalls, sales
from forecourt.plans.reports.sales import sales_wide_export
from tests.support import sort_rows, read_latest_output, collect_sorted


def get_local_output_path(lake, output_name):
    return Path(urlparse(lake.latest_output(output_name)).path)


def test_backfill_reports_rejected_snapshots_and_partitions_by_month(
    spark, odd_dir, lake
):
    sales.sales_snapshot_backfill(spark, odd_dir, lake.root)

    assert collect_sorted(read_latest_output(lake, sales.REJECTED_SNAPSHOTS)) == [
        ("export_1", "MISSING_COLUMNS"),
        ("export_2", "no_negative_units"),
        ("export_3", "EMPTY"),
        ("export_4", "not_empty"),
    ]
    assert (get_local_output_path(lake, "history/sales") / "year=1969/month=3").is_dir()


def test_unioned_records_keep_raw_values_and_use_null_for_missing_fields(
    spark, odd_dir, lake
):
    recalls.records_schema_drift(spark, odd_dir, lake.root)

    unioned_df = read_latest_output(lake, "history/recall_records").filter(
        "file_path LIKE 'year=2024%'"
    )
    fields_df = unioned_df.filter("record_no IN (1, 4)").selectExpr(
        "fields['safety.rating']", "fields['model_year']"
    )
    assert collect_sorted(fields_df) == [(None, " 2020 "), ("5", None)]


def test_export_round_trips_through_python_csv_reader(spark, odd_dir, lake):
    exported_rows = collect_sorted(sales_wide_export(spark, odd_dir, lake.root))

    parsed_rows = []
    for part_path in get_local_output_path(lake, "exports/sales_by_month").glob(
        "*.csv"
    ):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header[:4] == ["make", "model", "year", "m01"]
        parsed_rows += [
            (*row[:2], *(int(cell) if cell else None for cell in row[2:]))
            for row in rows
        ]
    assert sort_rows(parsed_rows) == exported_rows
