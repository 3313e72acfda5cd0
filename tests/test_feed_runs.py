"""End-to-end feed tests: idempotency, quality gates, failure recovery and incremental loads.

The deliveries are synthetic test data.
"""

import json
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from forecourt import GateError, Lake
from forecourt.definitions import read_sql_definition
from forecourt.feeds import recalls
from forecourt.feeds.runs import (
    RECALL_FEED,
    SALES_FEED,
    SERIES_FEED,
    open_days,
    run_feeds,
    skip_days,
)
from forecourt.feeds.staging import load_history
from forecourt.plans.feeds.runs import daily_run_next_day
from forecourt.schemas import STORED_TABLES
from forecourt.sources.folders import SUCCESS_MARKER_SETTING
from forecourt.warehouse import star
from forecourt.warehouse.integrity import enforce_integrity
from forecourt.warehouse.loading import lookup_natural_keys
from tests.odd_tables import RECALL, payload
from tests.support import (
    day,
    get_file_mtimes,
    make_df,
    parse_utc,
    collect_sorted,
    run_sql,
)

MONDAY = parse_utc("2025-01-06T06:00")
TUESDAY = parse_utc("2025-01-07T06:00")
SHEET = "Make,Model,Jan-20,Feb-20\nAcme,Bolt,10,25\nAcme,Bolt,10,20\nZeta,Arc,,3\n"
SALES_FACTS = [
    (day("2020-01-01"), "Acme", "Bolt", 10),
    (day("2020-02-01"), "Acme", "Bolt", 20),
    (day("2020-02-01"), "Zeta", "Arc", 3),
]


def deliveries(
    spark,
    received_at=MONDAY,
    sheet=SHEET,
    observations=(("2020-01-01", "3.5"),),
    records=(RECALL,),
):
    row_by_feed = {
        SALES_FEED: (f"export_{received_at:%Y%m%d}/a.csv", received_at, sheet),
        SERIES_FEED: (received_at.day, "A", received_at, 200, payload(*observations)),
        RECALL_FEED: (
            f"year=2025/{received_at.day}.json",
            received_at,
            json.dumps(records),
        ),
    }
    return {
        feed: make_df(spark, feed.deliveries, [row])
        for feed, row in row_by_feed.items()
    }


def collect_stored_tables(lake):
    return {
        name: collect_sorted(lake.table(name).read_or_empty()) for name in STORED_TABLES
    }


def collect_with_natural_keys(lake, fact, facts_df=None):
    return collect_sorted(
        lookup_natural_keys(lake, fact, facts_df or lake.read(fact.table)).drop("id")
    )


def test_rerun_is_idempotent_and_next_day_loads_incrementally(spark, lake):
    run_feeds(lake, deliveries(spark), MONDAY)
    monday_tables = collect_stored_tables(lake)
    assert collect_with_natural_keys(lake, star.SALES) == SALES_FACTS
    assert (len(monday_tables["dim_date"]), len(monday_tables["dim_vehicle"])) == (2, 2)

    mtimes_before = get_file_mtimes(lake.root)
    assert not any(
        outcome.error for outcome in run_feeds(lake, deliveries(spark), MONDAY)
    )
    assert collect_stored_tables(lake) == monday_tables
    assert all(
        "run_log" in path.parts
        for path, _ in get_file_mtimes(lake.root).items() ^ mtimes_before.items()
    )

    restated = deliveries(
        spark,
        TUESDAY,
        sheet="Make,Model,Feb-20,Mar-20\nAcme,Bolt,1,30\n",
        observations=[("2020-01-01", "9.9"), ("1990-01-01", "4.4")],
        records=[RECALL, {**RECALL, "Vehicle_Model": "Cub"}],
    )
    added_facts = [
        collect_with_natural_keys(lake, outcome.feed.fact, outcome.added_facts)
        for outcome in run_feeds(lake, restated, TUESDAY)
    ]
    assert added_facts == [
        [(day("2020-03-01"), "Acme", "Bolt", 30)],
        [(day("1990-01-01"), "A", 4.4)],
        [("Acme", "Cub", "R1", 2025)],
    ]
    tuesday_tables = collect_stored_tables(lake)
    for spec in (*star.DIMENSIONS, *star.FACTS):
        assert (
            tuesday_tables[spec.table][: len(monday_tables[spec.table])]
            == monday_tables[spec.table]
        )
    enforce_integrity(lake)
    history_df = (
        load_history(lake)
        .filter("table_name = 'stg_sales'")
        .select("month", "rows_loaded", "loaded_at")
    )
    assert collect_sorted(history_df) == [
        (1, 1, MONDAY),
        (2, 3, MONDAY),
        (3, 1, TUESDAY),
    ]


def test_quality_gate_failure_stops_only_the_affected_feed(spark, lake):
    sheet = "Make,Model,Jan-20\nZeta,Arc,-1\n"
    outcomes = run_feeds(
        lake,
        deliveries(spark, sheet=sheet, observations=[{"date": "2020-01-01"}]),
        MONDAY,
    )

    failed_rules = [outcome.error and outcome.error.rule for outcome in outcomes]
    assert failed_rules == ["no_negative_units", "MISSING_COLUMNS", None]
    non_empty_tables = {
        name for name, rows in collect_stored_tables(lake).items() if rows
    }
    assert non_empty_tables == {"stg_recalls", "dim_vehicle", "fact_recalls"}
    assert collect_sorted(lake.read("run_log").drop("detail")) == [
        (MONDAY, "recalls", "warehouse", "SUCCESS"),
        (MONDAY, "sales", "quality", "FAILED"),
        (MONDAY, "series", "validate", "FAILED"),
    ]


def test_corrected_file_replaces_failed_file(spark, lake):
    def run_sales_feed(*files):
        (outcome,) = run_feeds(lake, {SALES_FEED: make_df(spark, "sheet_files", files)})
        return outcome.error

    invalid_csv = "Make,Model,Feb-20\nZeta,Arc,-3"
    corrected_csv = "Make,Model,Feb-20\nZeta,Arc,3"
    assert run_sales_feed(
        ("export/a.csv", MONDAY, SHEET), ("export/b.csv", MONDAY, invalid_csv)
    )
    assert not run_sales_feed(("export/b.csv", TUESDAY, corrected_csv))
    assert collect_with_natural_keys(lake, star.SALES) == SALES_FACTS


def test_unexpected_error_is_raised_after_other_feeds_load(spark, lake):
    def raise_disk_full(_lake, _deliveries, _days):
        raise OSError("no space left")

    inputs = deliveries(spark)
    failing_inputs = {
        replace(SALES_FEED, land=raise_disk_full): inputs[SALES_FEED],
        RECALL_FEED: inputs[RECALL_FEED],
    }
    with pytest.raises(OSError, match="no space left"):
        run_feeds(lake, failing_inputs)

    assert collect_with_natural_keys(lake, star.RECALLS) == [
        ("Acme", "Bolt", "R1", 2025)
    ]
    failures_df = (
        lake.read("run_log")
        .filter("status = 'FAILED'")
        .select("feed", "stage", "detail")
    )
    assert collect_sorted(failures_df) == [("sales", "ingest", "no space left")]


def test_run_recovers_from_uncommitted_write_to_each_table(
    spark, lake_dir, monkeypatch
):
    sales_inputs = {SALES_FEED: deliveries(spark)[SALES_FEED]}
    original_write = DataFrameWriter.parquet
    for failing_table in (
        "stg_sales",
        "stg_sales_history",
        "dim_vehicle",
        "fact_sales",
        "stg_sales_merges",
    ):

        def write_with_failure(writer, path, failing_table=failing_table):
            """Write the data files of `failing_table` without the success marker, then raise."""
            if f"/{failing_table}/" not in path:
                return original_write(writer, path)
            original_write(writer.option(SUCCESS_MARKER_SETTING, False), path)
            raise OSError(f"died in {failing_table}")

        with monkeypatch.context() as patch, pytest.raises(
            OSError, match=failing_table
        ):
            patch.setattr(DataFrameWriter, "parquet", write_with_failure)
            run_feeds(Lake.open(spark, None, lake_dir), sales_inputs)

    lake = Lake.open(spark, None, lake_dir)
    run_feeds(lake, sales_inputs)
    assert collect_with_natural_keys(lake, star.SALES) == SALES_FACTS
    assert [
        lake.read(name).count() for name in ("stg_sales", "dim_date", "dim_vehicle")
    ] == [4, 2, 2]
    assert collect_sorted(load_history(lake).select("month", "rows_loaded")) == [
        (1, 1),
        (2, 3),
    ]


def test_integrity_check_reports_violated_key(spark, odd_dir):
    with pytest.raises(GateError, match="dim_date failed natural_key"):
        enforce_integrity(Lake.open(spark, odd_dir))


def test_all_feeds_recover_from_landing_and_cleaning_failures(
    spark, lake_dir, monkeypatch
):
    original_write = DataFrameWriter.parquet
    for failing_paths in (("/raw/",), ("_manifest", "/fetch_history/"), ("/cleaned/",)):

        def write_with_failure(writer, path, failing_paths=failing_paths):
            """For matching paths, raise just after a dataset write or just before a landing audit write."""
            if not any(fragment in path for fragment in failing_paths):
                return original_write(writer, path)
            if "/audit/" not in path:
                original_write(writer, path)
            raise OSError("died")

        with monkeypatch.context() as patch, pytest.raises(OSError, match="died"):
            patch.setattr(DataFrameWriter, "parquet", write_with_failure)
            run_feeds(Lake.open(spark, None, lake_dir), deliveries(spark))

    lake = Lake.open(spark, None, lake_dir)
    assert lake.read("run_log").filter("status = 'FAILED'").count() == 9
    run_feeds(lake, {feed: df.limit(0) for feed, df in deliveries(spark).items()})
    assert collect_with_natural_keys(lake, star.SALES) == SALES_FACTS
    assert collect_with_natural_keys(lake, star.MACRO) == [
        (day("2020-01-01"), "A", 3.5)
    ]
    assert collect_with_natural_keys(lake, star.RECALLS) == [
        ("Acme", "Bolt", "R1", 2025)
    ]
    assert collect_sorted(lake.read("fetch_history").select("fetch_id", "landed")) == [
        (6, True)
    ]
    assert [
        spark.read.parquet(lake.path(f"raw/{feed}")).count()
        for feed in ("sales", "series", "recalls")
    ] == [1, 1, 1]


def test_late_arriving_file_updates_only_its_date_partition(spark, lake):
    def make_recall_file(recall_id, received_at):
        return (
            f"year=2025/{recall_id}.json",
            received_at,
            json.dumps([{**RECALL, "Recall_ID": recall_id}]),
        )

    def get_tuesday_mtimes():
        raw_dir = "raw/recalls/year=2025/month=01/day=07"
        cleaned_dir = "cleaned/recalls/year=2025/ingestion_date=2025-01-07"
        return get_file_mtimes(lake.path(raw_dir)) | get_file_mtimes(
            lake.path(cleaned_dir)
        )

    initial_files = [make_recall_file("a", MONDAY), make_recall_file("b", TUESDAY)]
    run_feeds(lake, {RECALL_FEED: make_df(spark, "record_files", initial_files)})
    mtimes_before = get_tuesday_mtimes()
    run_feeds(
        lake,
        {
            RECALL_FEED: make_df(
                spark, "record_files", [initial_files[1], make_recall_file("c", MONDAY)]
            )
        },
    )

    assert mtimes_before and get_tuesday_mtimes() == mtimes_before
    assert recalls.get_landing_area(lake).manifest().count() == 3
    cleaned_df = recalls.get_cleaned_dataset(lake).read(
        "recall_id string, ingestion_date date"
    )
    assert collect_sorted(cleaned_df) == [
        ("a", MONDAY.date()),
        ("b", TUESDAY.date()),
        ("c", MONDAY.date()),
    ]


def test_day_that_fails_quality_gate_is_retried_until_skipped(spark, lake):
    def run_series_feed(received_at, *observations):
        (outcome,) = run_feeds(
            lake,
            {
                SERIES_FEED: deliveries(spark, received_at, observations=observations)[
                    SERIES_FEED
                ]
            },
        )
        return outcome.error and outcome.error.rule

    assert run_series_feed(MONDAY, ("2020-01-01", "0")) == "not_all_zero"
    assert run_series_feed(TUESDAY, {"date": "2020-02-01"}) == "MISSING_COLUMNS"
    assert open_days(lake, SERIES_FEED) == {MONDAY.date(), TUESDAY.date()}
    skip_days(lake, SERIES_FEED, [TUESDAY.date()])
    assert run_series_feed(parse_utc("2025-01-08T06:00"), ("2020-03-01", "1")) is None
    assert collect_with_natural_keys(lake, star.MACRO) == [
        (day("2020-01-01"), "A", 0.0),
        (day("2020-03-01"), "A", 1.0),
    ]
    assert not open_days(lake, SERIES_FEED)


def test_incremental_runs_match_full_load_daily_counts(spark, sample_dir, lake_dir):
    result = collect_sorted(daily_run_next_day(spark, sample_dir, lake_dir))
    date_queries = {
        "raw_sales": f"SELECT ingestion_timestamp_utc FROM ({read_sql_definition('sales_ingest')})",
        "raw_recalls": f"SELECT ingestion_timestamp_utc FROM ({read_sql_definition('records_ingest')})",
        "raw_series": f"SELECT ingestion_timestamp_utc FROM ({read_sql_definition('series_ingest')}) WHERE landed",
        "cleaned_series": f"SELECT ingest_date FROM ({read_sql_definition('series_transform')})",
        "cleaned_recalls": f"SELECT ingestion_date FROM ({read_sql_definition('records_transform')})",
    }
    for dataset, sql in date_queries.items():
        expected = run_sql(
            sample_dir,
            f"SELECT moment::DATE, count(*) FROM ({sql}) AS days(moment) GROUP BY 1",
        )
        assert [
            (row[1], row[4]) for row in result if row[0] == dataset
        ] == collect_sorted(expected)

    assert all(
        added_count == 0
        for _, delivery_date, _, added_count, _ in result
        if delivery_date and delivery_date < day("2025-12-31")
    )
    assert all(
        initial_count == 0
        for _, delivery_date, initial_count, _, _ in result
        if delivery_date and delivery_date > day("2025-12-31")
    )
    assert {
        name
        for name, delivery_date, _, added_count, _ in result
        if not delivery_date and added_count
    } >= {"stg_series", "fact_sales"}
    lake = Lake.open(spark, sample_dir, lake_dir)
    assert lake.read("fetch_history").count() == lake.read("series_responses").count()
