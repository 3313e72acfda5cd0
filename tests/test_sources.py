"""Tests for the file, series HTTP service and database sources. No test opens a network connection."""

import json
import os
from functools import partial
from urllib.error import HTTPError
from urllib.request import urlopen

from forecourt import Lake
from forecourt.feeds import sales
from forecourt.feeds.intake import INVALID_FILES_PATH, ingest_folders
from forecourt.feeds.runs import RECALL_FEED, run_feeds
from forecourt.plans.feeds.series import (
    ingestion_state,
    series_incremental_fetch,
    series_live_fetch,
)
from forecourt.sources.database import DatabaseTable, embedded_database_url
from forecourt.sources.files import list_files, read_files, read_series_files
from forecourt.sources.service import URL_SETTING, HttpService
from tests.odd_tables import payload
from tests.support import (
    day,
    make_df,
    parse_utc,
    read_latest_output,
    collect_sorted,
    write_files,
)

NOON = parse_utc("2025-01-05T12:00")


def test_read_files_returns_full_content_and_relative_paths(spark, tmp_path):
    files = {"year=2025/a b.json": '{"é": 1}\r\n', "top.csv": "Make,Model\n"}
    folder = write_files(tmp_path / "raw [1] 100%", files)
    for name in files:
        os.utime(f"{folder}/{name}", (NOON.timestamp(), NOON.timestamp()))
    assert collect_sorted(read_files(spark, folder)) == [
        (name, NOON, files[name]) for name in sorted(files)
    ]


def test_saved_payloads_are_read_as_responses(spark, tmp_path):
    folder = write_files(
        tmp_path, {"series_id=GDP/2024-03-01.json": "{}", "notes.json": "{}"}
    )
    responses_df = read_series_files(spark, folder).drop("fetch_id")
    assert collect_sorted(responses_df) == [
        ("GDP", parse_utc("2024-03-01T23:59:59"), 200, "{}")
    ]


def test_read_files_includes_files_of_any_name_or_size(spark, tmp_path):
    files = {
        ".b.json": "[]",
        "_hidden/_a.csv": "Make",
        "data.gz": "not packed",
        "empty.csv": "",
    }
    assert collect_sorted(
        read_files(spark, write_files(tmp_path, files)).drop("received_at")
    ) == list(files.items())


def test_large_directory_tree_is_listed_in_parallel(spark, tmp_path):
    files = {f"{a}/{b}/file": "" for a in range(3) for b in range(3)}
    listing_df = list_files(
        spark, f"file://{write_files(tmp_path, files)}", entries_per_task=2
    )
    assert collect_sorted(listing_df.select("file_path", "size")) == [
        (name, 0) for name in files
    ]
    assert len({path.rpartition("/")[0] for path in listing_df.inputFiles()}) == 3


def test_already_ingested_files_are_not_reopened(spark, tmp_path, lake):
    folder = write_files(tmp_path / "raw", {"old.json": "[{}]"})
    run_feeds(lake, {RECALL_FEED: read_files(spark, folder)})
    files_df = read_files(
        spark,
        write_files(tmp_path / "raw", {"new.json": "[{}]"}),
        partial(RECALL_FEED.unlanded, lake),
    )
    os.remove(f"{folder}/old.json")
    assert not run_feeds(lake, {RECALL_FEED: files_df})[0].error


def test_zero_byte_upload_is_reported_and_fails_only_the_sales_feed(
    spark, tmp_path, lake
):
    sheets = {
        "1/a.csv": "Make,Model,Jan-20\na,b,1",
        "1/_b.csv": "make\nx",
        "2/a.csv": "",
        "2/a.tmp": "é",
    }
    records = {".a.json": "[{}, {}]", "b.json": "[", "b.metadata.json": ""}
    report_df = ingest_folders(
        lake,
        write_files(tmp_path / "sheets", sheets),
        write_files(tmp_path / "records", records),
    )

    assert collect_sorted(report_df) == [
        ("recalls", ".a.json", 8, "OK", 2, "MALFORMED"),
        ("recalls", "b.json", 1, "INVALID", 0, "MALFORMED"),
        ("recalls", "b.metadata.json", 0, "IGNORED", 0, "MALFORMED"),
        ("sales", "1/_b.csv", 6, "INVALID", 1, "EMPTY"),
        ("sales", "1/a.csv", 23, "OK", 1, "EMPTY"),
        ("sales", "2/a.csv", 0, "ZERO_BYTES", 0, "EMPTY"),
        ("sales", "2/a.tmp", 2, "IGNORED", 0, "EMPTY"),
    ]
    assert collect_sorted(
        read_latest_output(lake, INVALID_FILES_PATH).select("file_path")
    ) == [("1/_b.csv",), ("2/a.csv",), ("b.json",)]
    assert collect_sorted(lake.read("run_log").select("feed", "stage", "status")) == [
        ("recalls", "warehouse", "SUCCESS"),
        ("sales", "validate", "FAILED"),
    ]
    assert (
        sales.landing_area(lake).manifest().count() == 3
        and not lake.table("stg_sales").exists()
    )


def test_failed_request_does_not_block_other_requests(
    spark, tables, tmp_path, lake_dir
):
    # Stub the service with a directory of response files, each named after its request.
    query = "get?series_id={}&observation_start=2020-01-01&file_type=json"
    responses = {
        query.format("A%26B"): payload(("2020-01-01", "1")),
        query.format("QUIET"): "{}",
    }

    def fake_open_url(url, timeout):
        assert timeout == 30
        if "SLOW" in url:
            raise TimeoutError(url)
        if "BUSY" in url:
            raise HTTPError(url, 429, "Too Many Requests", None, None)
        return urlopen(url.replace("%", "%25").replace("?", "%3F"))

    service = HttpService(
        f"file://{write_files(tmp_path / 'service', responses)}/get",
        open_url=fake_open_url,
    )
    data_dir = tables(
        dim_indicator=enumerate(["A&B", "BUSY", "QUIET", "SLOW", "UNKNOWN", None])
    )
    result_df = series_live_fetch(spark, data_dir, lake_dir, day("2020-01-01"), service)

    assert collect_sorted(result_df.drop("since")) == [
        ("A&B", 200, "SUCCESS", 1, None),
        ("BUSY", 429, "FAILED", 0, "Too Many Requests"),
        ("QUIET", 200, "NO_NEW_DATA", 0, None),
        ("SLOW", None, "FAILED", 0, "TimeoutError"),
        ("UNKNOWN", None, "FAILED", 0, "URLError"),
    ]
    assert Lake.open(spark, data_dir, lake_dir).read("series_responses").count() == 5


def test_missing_url_fails_requests_with_reason_and_records_no_outage(
    spark, tables, lake_dir
):
    data_dir = tables(dim_indicator=[(1, "A")])
    result_df = series_live_fetch(spark, data_dir, lake_dir)
    assert collect_sorted(result_df.select("status", "error")) == [
        ("FAILED", f"{URL_SETTING} is not set")
    ]
    assert Lake.open(spark, data_dir, lake_dir).read("series_responses").isEmpty()


def test_fetch_resumes_from_stored_ingestion_state(spark, tables, lake_dir):
    responses = [(1, "A", NOON, 200, payload(("2024-12-01", ".")))]
    data_dir = tables(dim_indicator=[(1, "A"), (2, "B")], series_responses=responses)
    ingestion_state(spark, data_dir, lake_dir)
    requests_df = series_live_fetch(spark, data_dir, lake_dir).select(
        "series_id", "since"
    )
    assert collect_sorted(requests_df) == [("A", day("2024-12-01")), ("B", None)]


def test_incremental_fetch_starts_from_latest_staged_date(spark, tables, tmp_path):
    observations = payload(
        ("2020-01-01", "1"), ("2020-02-01", "2"), ("2020-03-01", "3")
    )
    responses = {
        "get?series_id=OLD&observation_start=2020-02-01&file_type=json": observations,
        "get?series_id=NEW&file_type=json": json.dumps({"observations": []}),
    }
    data_dir = tables(
        series_responses=[(1, "OLD", NOON, None, None), (2, "NEW", NOON, None, None)],
        stg_series=[(day("2020-02-01"), "OLD", None, 2020, 2)],
    )
    url = f"file://{write_files(tmp_path / 'service', responses)}/get"
    service = HttpService(
        url, open_url=lambda url, timeout: urlopen(url.replace("?", "%3F"))
    )

    assert collect_sorted(
        series_incremental_fetch(spark, data_dir, service=service).drop("since")
    ) == [
        ("NEW", "NO_NEW_DATA", None, None),
        ("OLD", "SUCCESS", day("2020-02-01"), 2.0),
        ("OLD", "SUCCESS", day("2020-03-01"), 3.0),
    ]


def test_duplicate_task_commit_does_not_duplicate_database_rows(spark, monkeypatch):
    df = make_df(
        spark, "name string, year int", [("a", 2024), ("a", 2024), (None, None)]
    )
    table = DatabaseTable(spark, embedded_database_url(), "names", split_by="year")
    table.create(like=df)
    original_write = DatabaseTable._write
    duplicates = [df.limit(1)]

    def write_with_duplicate_commit(self, batch_df, name, mode):
        original_write(
            self,
            (
                batch_df.union(duplicates.pop())
                if mode == "append" and duplicates
                else batch_df
            ),
            name,
            mode,
        )

    monkeypatch.setattr(DatabaseTable, "_write", write_with_duplicate_commit)
    table.append(df)
    assert not duplicates and collect_sorted(table.read()) == collect_sorted(df)
