"""Ingestion of source folders, with a per-file validation report."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from forecourt.feeds import recalls, sales
from forecourt.feeds.runs import RECALL_FEED, SALES_FEED, run_feeds
from forecourt.runtime import materialize, run_concurrently
from forecourt.sources.files import read_files
from forecourt.sources.lake import Lake

log = logging.getLogger(__name__)

INVALID_FILES_PATH = "audit/faulty_files"


def ingest_folders(lake: Lake, sheets_folder: str, records_folder: str) -> DataFrame:
    """Run the sales and recall feeds on their folders and return the `file_report` for all files in both.

    Zero-byte uploads are landed like any other file. One in the latest sales snapshot fails the sales feed.
    """
    sales_files, recall_files = (
        read_files(lake.spark, folder) for folder in (sheets_folder, records_folder)
    )
    steps = [
        lambda: file_report(lake, sales_files, recall_files),
        lambda: run_feeds(lake, {SALES_FEED: sales_files, RECALL_FEED: recall_files}),
    ]
    return run_concurrently(lake.spark, steps)[0]


def file_report(
    lake: Lake, sales_files: DataFrame, recall_files: DataFrame
) -> DataFrame:
    """Report `file_size_bytes`, `status`, `record_count` and `feed_verdict` per `feed` and `file_path`.

    The status is the first that applies: IGNORED (file name not used by the feed), ZERO_BYTES, INVALID (malformed
    or missing a required column) or OK. ZERO_BYTES and INVALID entries are also written to `audit/faulty_files`.
    """
    sales_checks = materialize(sales.validate_files(sales_files), "sheet-checks")
    latest = sales_checks.filter(
        col("snapshot") == sales_checks.selectExpr("max(snapshot)").scalar()
    )
    recall_checks = recalls.parse(recall_files).selectExpr(
        "file_path",
        "octet_length(body) AS size",
        "record_count",
        "record_count IS NOT NULL AS is_valid",
    )
    recall_checks = materialize(recall_checks, "record-checks")
    recall_totals = recalls.sum_validation_counts(
        recalls.compute_validation_counts(recall_checks)
    )

    report = _build_feed_report(
        "sales",
        sales_files,
        sales_checks,
        sales.compute_snapshot_verdict(latest).scalar(),
    ).union(
        _build_feed_report(
            "recalls",
            recall_files,
            recall_checks,
            recall_totals.select(recalls.verdict()).scalar(),
        )
    )
    report = materialize(report, "file-report")
    if count := lake.publish(
        INVALID_FILES_PATH, report.filter("status IN ('ZERO_BYTES', 'INVALID')")
    ).count():
        log.warning(
            "%d files are empty or invalid, listed in %s",
            count,
            lake.path(INVALID_FILES_PATH),
        )
    return report


def _build_feed_report(
    feed: str, files: DataFrame, checks: DataFrame, verdict: Column
) -> DataFrame:
    checked_files = checks.selectExpr(
        "file_path",
        "bigint(size) AS file_size_bytes",
        "CASE WHEN size = 0 THEN 'ZERO_BYTES' WHEN is_valid THEN 'OK' ELSE 'INVALID' END AS status",
        "coalesce(record_count, 0L) AS record_count",
    )
    ignored_files = files.join(checks, "file_path", "left_anti")
    all_files = checked_files.union(
        ignored_files.selectExpr("file_path", "octet_length(body)", "'IGNORED'", "0")
    )
    return all_files.select(lit(feed).alias("feed"), "*", verdict.alias("feed_verdict"))
