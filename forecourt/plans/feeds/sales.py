"""Jobs that process the sales sheets."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, when

from forecourt.feeds import sales
from forecourt.functions.dates import ALL_FRENCH_MONTHS, label_month, year_and_month
from forecourt.operators import gates
from forecourt.operators.incremental import deduplicate_by_key
from forecourt.runtime import materialize
from forecourt.sources.datasets import Dataset
from forecourt.sources.lake import Lake

log = logging.getLogger(__name__)

REJECTED_SNAPSHOTS = "audit/sales_rejected_snapshots"


def sales_ingest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land the delivered CSV files unchanged by UTC date and return the manifest."""
    lake = Lake.open(spark, data_dir, lake_dir)
    sales.ingest(lake, lake.read("sheet_files"))
    return sales.landing_area(lake).manifest()


def sales_validate(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Check that every snapshot is non-empty and has Make and Model columns, and flag the latest one.

    This job only reports. The gate that stops the feed is `feeds.sales.enforce_valid`.
    """
    files_df = Lake.open(spark, data_dir, lake_dir).read("sheet_files")
    latest_snapshot = (
        sales.filter_csv_files(files_df).selectExpr("max(snapshot)").scalar()
    )
    return sales.build_validation_report(files_df).withColumn(
        "is_latest", col("snapshot") == latest_snapshot
    )


def sales_transform(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Unpivot the latest wide sheet into clean monthly rows per vehicle, partitioned by year and month."""
    lake = Lake.open(spark, data_dir, lake_dir)
    return sales.transform(lake, sales.get_latest_snapshot(lake.read("sheet_files")))


def sales_quality_gate(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Check that staged sales are non-empty and contain no negative units or duplicate rows.

    Pass the report to `operators.gates.enforce_rules` to stop a load at the first failed rule.
    """
    return sales.quality_report(Lake.open(spark, data_dir, lake_dir).read("stg_sales"))


def sales_staging_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append the latest sheet's vehicle-month rows that are not yet staged, and return them."""
    lake = Lake.open(spark, data_dir, lake_dir)
    return sales.stage(lake, sales_transform(spark, data_dir, lake.root))


def sales_cleaning_counts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count the kept, duplicate and rejected cells (by reason) for each snapshot and column label."""
    cells_df = sales.unpivot_sheets(
        Lake.open(spark, data_dir, lake_dir).read("sheet_files")
    )
    rules = sales.CELL_REJECTION_RULES
    is_valid = f"fault = '{gates.PASSED}'"
    # Only valid cells need deduplication keys; a label's other cells aggregate map-side before the shuffle.
    dedup_exprs = [
        f"if({is_valid}, {name}, NULL) AS {name}"
        for name in ("vehicle_make", "vehicle_model", "units_sold")
    ]
    group_cols = ["snapshot", "label", "sale_date"]
    classified_df = cells_df.withColumn("fault", gates.verdict(**rules)).selectExpr(
        *group_cols, "fault", *dedup_exprs
    )
    return (
        classified_df.groupBy(*classified_df.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*group_cols)
        .agg(
            expr("sum(copies) AS cells"),
            *(
                expr(f"sum(if(fault = '{name}', copies, 0)) AS {name}")
                for name in rules
            ),
            expr(f"sum(if({is_valid}, copies - 1, 0)) AS duplicates"),
            expr(f"count_if({is_valid}) AS kept"),
        )
    )


def sales_rejected_cells(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """List the non-empty month cells rejected from the latest sheet, so that the sender can correct them.

    Each cell is written to `audit/sales_rejected_cells` with its file, row, label and rejection reason.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    rejected_df = (
        sales.unpivot_sheets(sales.get_latest_snapshot(lake.read("sheet_files")))
        .withColumn("fault", gates.verdict(**sales.CELL_REJECTION_RULES))
        .filter("cell != '' AND fault IN ('missing_name', 'bad_units')")
        .select(
            "file_path",
            "row_no",
            "label",
            "vehicle_make",
            "vehicle_model",
            "cell",
            "fault",
        )
    )
    return lake.publish("audit/sales_rejected_cells", rejected_df)


def sales_recover_french_months(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Recover the sales figures dropped because only four French month names are recognized by default."""
    files_df = Lake.open(spark, data_dir, lake_dir).read("sheet_files")

    def parse_unrecognized_month(label: Column) -> Column:
        return when(label_month(label).isNull(), label_month(label, ALL_FRENCH_MONTHS))

    return sales.figures(files_df, parse_unrecognized_month).distinct()


def sales_snapshot_backfill(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill the sales history as if every snapshot had been validated and loaded in order.

    An insert-only load keeps the first value for each key, so a single pass that takes each key from
    its earliest accepted snapshot is equivalent to replaying every load. The history is written to
    `history/sales`, and rejected snapshots with their failed rule to `audit/sales_rejected_snapshots`.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    files_df = lake.read("sheet_files")
    sales_df = materialize(sales.figures(files_df), "sheet-figures")

    failed_rule_sql = f"""CASE WHEN verdict != '{gates.PASSED}' THEN verdict
                           WHEN least_units IS NULL THEN '{gates.NOT_EMPTY.name}'
                           WHEN least_units < 0 THEN '{sales.NO_NEGATIVE_UNITS.name}' END AS rule"""
    min_units_df = sales_df.groupBy("snapshot").agg(
        F.min("units_sold").alias("least_units")
    )
    validation_df = sales.build_validation_report(files_df).join(
        min_units_df, "snapshot", "left"
    )
    rejected_df = lake.publish(
        REJECTED_SNAPSHOTS,
        validation_df.selectExpr("snapshot", failed_rule_sql).dropna(),
    )
    if rejected_count := rejected_df.count():
        log.warning(
            "rejected %d sales snapshots, listed in %s",
            rejected_count,
            lake.path(REJECTED_SNAPSHOTS),
        )

    accepted_df = sales_df.join(rejected_df, "snapshot", "left_anti")
    history_df = deduplicate_by_key(accepted_df, sales.KEY, ["snapshot", "units_sold"])
    published_df = lake.publish(
        "history/sales",
        history_df.withColumns(year_and_month("sale_date")),
        sales.PERIOD_COLUMNS,
    )
    return published_df.select(*sales.KEY, "units_sold", "snapshot")


def sales_snapshot_diff(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report the rows the latest sheet added, removed or restated, exposing changes an insert-only load misses."""
    files_df = Lake.open(spark, data_dir, lake_dir).read("sheet_files")
    snapshots = sales.list_latest_snapshots(files_df, 2)
    is_latest = col("snapshot").isin(snapshots[:1])
    change_type_sql = """CASE WHEN old_units IS NULL THEN 'ADDED'
                     WHEN new_units IS NULL THEN 'REMOVED' ELSE 'RESTATED' END AS change"""
    return (
        sales.figures(sales.filter_by_snapshots(files_df, snapshots))
        .groupBy(*sales.KEY)
        .agg(
            F.min(when(~is_latest, col("units_sold"))).alias("old_units"),
            F.min(when(is_latest, col("units_sold"))).alias("new_units"),
        )
        .filter("old_units IS DISTINCT FROM new_units")
        .selectExpr("*", change_type_sql)
    )


def staged_partition_reprocess(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Reprocess the latest sheet into a month-partitioned dataset of staged sales, and summarize each month.

    Only the partitions of `history/sales_by_month` that the sheet covers are overwritten. The overwrite
    runs twice to simulate a job retry and must be idempotent.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    monthly_dataset = Dataset(
        spark, lake.new_output("history/sales_by_month"), sales.PERIOD_COLUMNS
    )
    staged_df = (
        lake.read("stg_sales")
        .filter("sale_date IS NOT NULL")
        .selectExpr(*sales.KEY, "double(units_sold) AS units_sold", "false AS replaced")
    )
    monthly_dataset.write(staged_df.withColumns(year_and_month("sale_date")))

    cleaned_df = sales.clean(sales.get_latest_snapshot(lake.read("sheet_files")))
    sheet_df = materialize(cleaned_df.withColumn("replaced", lit(True)), "sheet")
    for _ in range(2):
        monthly_dataset.write_partitions(sheet_df)
    return (
        monthly_dataset.read(sheet_df.schema)
        .groupBy("year", "month")
        .agg(
            count("*").alias("row_count"),
            F.sum("units_sold").alias("units"),
            bool_or("replaced").alias("replaced"),
        )
    )
