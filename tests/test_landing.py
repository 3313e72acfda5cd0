"""Tests for raw file ingestion and its data quality gates. The malformed files are synthetic."""

import json
from pathlib import Path

import pytest

from forecourt import GateError
from forecourt.feeds import recalls, sales, series
from forecourt.plans.feeds.recalls import records_cleaning_counts, records_schema_drift
from tests.odd_tables import RECALL, RECORD_FILES, SHEET_FILES, payload
from tests.support import (
    day,
    get_file_mtimes,
    make_df,
    sort_rows,
    parse_utc,
    read_latest_output,
    collect_sorted,
)

NOON = parse_utc("2025-01-05T12:00")
NEXT_NOON = parse_utc("2025-01-06T12:00")


def make_delivered_files_df(spark, *bodies, suffix):
    return make_df(
        spark,
        "sheet_files",
        [(f"a/{i}{suffix}", NOON, body) for i, body in enumerate(bodies)],
    )


def test_sales_ingest_is_idempotent_and_partitions_raw_sheets_by_utc_date(spark, lake):
    for _ in range(2):
        sales.ingest(lake, make_df(spark, "sheet_files", SHEET_FILES))

    landing_area = sales.landing_area(lake)
    expected_sheets = sort_rows(
        file for file in SHEET_FILES if file[0].endswith(".csv")
    )
    assert (
        collect_sorted(landing_area.files().select("file_path", "received_at", "body"))
        == expected_sheets
    )
    assert landing_area.manifest().count() == len(expected_sheets)
    partition_df = spark.read.parquet(lake.path("raw/sales/year=2025/month=01/day=05"))
    assert collect_sorted(partition_df.select("file_path")) == [("export_1/a.csv",)]


def test_reingesting_date_overwrites_only_its_partition(spark, lake):
    recalls.ingest(
        lake,
        make_df(
            spark,
            "record_files",
            [("a.json", NOON, "[]"), ("b.json", NEXT_NOON, "[1]")],
        ),
    )
    next_day_mtimes = get_file_mtimes(
        lake.path("raw/recalls/year=2025/month=01/day=06")
    )
    landed_df = recalls.ingest(
        lake, make_df(spark, "record_files", [("c.json", NOON, "{")])
    )

    columns = ["file_path", "record_count"]
    assert collect_sorted(landed_df.select(*columns)) == [("c.json", None)]
    assert collect_sorted(
        recalls.get_landing_area(lake).manifest().select(*columns)
    ) == [("b.json", 1), ("c.json", None)]
    assert collect_sorted(lake.read("recalls_state").select(*columns)) == [
        ("b.json", 1)
    ]
    assert (
        get_file_mtimes(lake.path("raw/recalls/year=2025/month=01/day=06"))
        == next_day_mtimes
    )


def test_sales_ingest_without_csv_files_raises(spark, lake):
    with pytest.raises(GateError, match="NO_FILES"):
        sales.ingest(lake, make_delivered_files_df(spark, "Make,Model", suffix=".tmp"))
    assert not Path(lake.root).exists()


def test_series_ingest_upserts_payloads_by_series_and_date(spark, lake):
    old_body = payload(("2020-01-01", "1"))
    new_body = payload(("2020-01-01", "2"))
    first_batch = [
        (1, "A", NOON, 200, old_body),
        (2, "B", NOON, 200, old_body),
        (3, "A", NEXT_NOON, 200, old_body),
    ]
    second_batch = [(4, "A", NOON, 200, new_body), (5, "B", NOON, 500, new_body)]
    for responses in (first_batch, second_batch, second_batch):
        series.ingest(lake, make_df(spark, "series_responses", responses))

    landed_df = series.landed_payloads(lake, [day("2025-01-05"), day("2025-01-06")])
    assert collect_sorted(landed_df.select("fetch_id", "body")) == [
        (2, old_body),
        (3, old_body),
        (4, new_body),
    ]
    assert collect_sorted(lake.read("fetch_history").select("fetch_id")) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


@pytest.mark.parametrize(
    ("bodies", "rule"),
    [
        ([], "NO_FILES"),
        (["make,model\n"], "EMPTY"),
        (["Make,Model\na,b", "Make, Model"], "MISSING_COLUMNS"),
    ],
)
def test_sales_gate_reports_first_failed_rule(spark, bodies, rule):
    with pytest.raises(GateError, match=rule):
        sales.enforce_valid(
            sales.get_latest_snapshot(
                make_delivered_files_df(spark, *bodies, suffix=".csv")
            )
        )


@pytest.mark.parametrize(
    ("bodies", "rule"),
    [
        ([None], "NO_FILES"),
        (["{", payload({"date": "x"})], "MALFORMED"),
        (["{}", payload({"date": "x"})], "MISSING_COLUMNS"),
        (["{}", payload()], "EMPTY"),
    ],
)
def test_series_gate_reports_first_failed_rule(spark, bodies, rule):
    responses = [
        (fetch_id, "A", NOON, 200, body) for fetch_id, body in enumerate(bodies)
    ]
    with pytest.raises(GateError, match=rule):
        series.enforce_valid(make_df(spark, "series_responses", responses))


@pytest.mark.parametrize(
    ("bodies", "rule"),
    [
        ([], "NO_FILES"),
        (["[{}]", ""], "MALFORMED"),
        (['{"results": []}', json.dumps(RECALL)], "EMPTY"),
    ],
)
def test_recall_gate_reports_first_failed_rule(spark, bodies, rule):
    with pytest.raises(GateError, match=rule):
        recalls.enforce_valid(make_delivered_files_df(spark, *bodies, suffix=".json"))


def test_recall_transform_preserves_all_fields_and_reports_skipped_files(spark, lake):
    recalls.transform(lake, make_df(spark, "record_files", RECORD_FILES))

    cleaned_df = spark.read.parquet(lake.path("cleaned/recalls")).filter(
        "recall_id = 'R3'"
    )
    units_affected_df = cleaned_df.select(
        "fields.units_affected.text", "fields.units_affected.number"
    )
    assert collect_sorted(units_affected_df) == [(None, 5.0), ("5", None)]
    assert collect_sorted(cleaned_df.selectExpr("fields['remedy.steps'].list")) == [
        ("[]",),
        ("[]",),
    ]
    skipped_df = read_latest_output(lake, recalls.SKIPPED_FILES_PATH).select(
        "file_path"
    )
    assert collect_sorted(skipped_df) == [
        (f"year=2025/month=01/day=02/{name}.json",) for name in "abc"
    ]


def test_sales_transform_overwrites_previous_cleaned_sheet(spark, lake):
    sales.transform(
        lake, make_delivered_files_df(spark, "Make,Model,Jan-20\na,b,1", suffix=".csv")
    )
    batch_df = sales.transform(
        lake, make_delivered_files_df(spark, "Make,Model,Feb-20\na,b,2", suffix=".csv")
    )
    assert collect_sorted(batch_df) == [(day("2020-02-01"), "a", "b", 2.0, 2020, 2)]


def test_late_arriving_response_does_not_overwrite_newer_payload(spark, lake):
    for fetch_id, hour in ((1, "18"), (2, "06")):
        response = (
            fetch_id,
            "A",
            parse_utc(f"2025-01-05T{hour}:00"),
            200,
            payload(("2020-01-01", hour)),
        )
        series.ingest(lake, make_df(spark, "series_responses", [response]))

    assert collect_sorted(series.landed_payloads(lake).select("fetch_id")) == [(1,)]
    assert collect_sorted(lake.read("fetch_history").select("fetch_id", "landed")) == [
        (1, True),
        (2, False),
    ]


def test_empty_recall_batch_clears_only_its_cleaned_partition(spark, lake):
    body = json.dumps([RECALL])
    recalls.transform(
        lake,
        make_df(
            spark, "record_files", [("a.json", NOON, body), ("b.json", NEXT_NOON, body)]
        ),
    )
    assert recalls.transform(
        lake, make_df(spark, "record_files", [("a.json", NOON, "[]")])
    ).isEmpty()
    cleaned_df = recalls.get_cleaned_dataset(lake).read(
        "recall_id string, ingestion_date date"
    )
    assert collect_sorted(cleaned_df) == [("R1", NEXT_NOON.date())]


def test_records_are_deduplicated_by_field_value_and_type(spark, tables):
    expected_counts_by_body = {
        '[{"a": [100, {"b": -0.0}]}, {"a": [1e2, {"b": 0}]}, {"a": [100.00, {"b": 0}]}]': 1,
        '[{"a": [0.0000001]}, {"a": [1e-7]}]': 1,
        '[{"score": "-0"}, {"score": "0"}]': 1,
        '[{"a": true}, {"a": "true"}]': 2,
        '[{"a": ["1.0", 1.5]}, {"a": ["1", 1.5]}]': 2,
        '[{"a": [9007199254740993, 0.5]}, {"a": [9007199254740992, 0.5]}]': 2,
    }
    files = [
        (f"{i}.json", NOON, body) for i, body in enumerate(expected_counts_by_body)
    ]
    counts = collect_sorted(
        records_cleaning_counts(spark, tables(record_files=files)).select(
            "file_path", "rows_after"
        )
    )
    assert [count for _, count in counts] == list(expected_counts_by_body.values())


def test_field_names_differing_only_in_case_are_both_preserved(spark, tables, lake):
    files = [("a.json", NOON, '[{"Note": "x", "NOTE": "y"}]')]
    recalls.transform(lake, make_df(spark, "record_files", files))
    fields_df = spark.read.parquet(lake.path("cleaned/recalls")).selectExpr(
        "explode(fields)"
    )

    assert collect_sorted(fields_df.select("key", "value.text")) == [
        ("note", "x"),
        ("note#2", "y"),
    ]
    assert records_schema_drift(spark, tables(record_files=files)).count() == 2


def make_oversized_file_df(spark, prefix, element_template, suffix):
    """Return a DataFrame with one 140 MB file, which exceeds the VARIANT size limit."""
    element_expr = f"replace('{element_template}', '#', repeat('x', int(1000000 + id)))"
    body_expr = f"concat('{prefix}', repeat({element_expr}, 140), '{suffix}') AS body"
    return spark.range(1, numPartitions=16).selectExpr(
        "'a.json' AS file_path", "now() AS received_at", body_expr
    )


def test_parses_body_exceeding_variant_size_limit(spark):
    files_df = make_oversized_file_df(
        spark, '{"Results": [', '{"Summary": "#"},', '7, {"Recall_ID": "R9"}]}'
    )
    assert collect_sorted(
        recalls.parse(files_df).selectExpr(
            "record_count", "string(listed[141].Recall_ID)"
        )
    ) == [(142, "R9")]

    truncated_df = make_oversized_file_df(spark, "[", '{"Summary": "#"},', "")
    assert collect_sorted(recalls.parse(truncated_df).select("record_count")) == [
        (None,)
    ]


def test_oversized_record_raises_instead_of_skipping_file(spark):
    with pytest.raises(Exception, match="too large to read"):
        recalls.parse(
            make_oversized_file_df(spark, '[{"Steps": [', '"#",', "0]}]")
        ).select("record_count").collect()
