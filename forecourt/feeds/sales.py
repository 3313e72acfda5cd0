"""The sales feed: snapshots of a wide CSV sheet with one row per vehicle and one column per month.

A snapshot is a folder of files. Snapshots are ordered by folder name, not by arrival time.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    desc,
    inline,
    lit,
    posexplode,
    size,
    struct,
)

from forecourt.feeds.landing import LandingArea, repartition_files
from forecourt.feeds.lookups import sales_in_scope
from forecourt.feeds.staging import append_staged
from forecourt.functions.dates import label_month, year_and_month
from forecourt.functions.delimited import (
    cell_at,
    data_lines,
    header_names,
    split_raw_cells,
)
from forecourt.functions.numbers import to_number, to_whole_number
from forecourt.functions.paths import folder
from forecourt.functions.text import nullify_placeholders
from forecourt.operators import gates
from forecourt.operators.frames import explode_records, with_pushdown_barrier
from forecourt.operators.incremental import find_new_rows
from forecourt.sources.lake import Lake

SOURCE = "used_cars_csv"
KEY = ("sale_date", "vehicle_make", "vehicle_model")
PERIOD_COLUMNS = ("year", "month")

# Columns that hold no sales figures, and placeholder values for a missing make or model.
DESCRIPTIVE_COLUMNS = ("Make", "Model", "Logo")
NULL_PLACEHOLDERS = ("", "NA", "N/A", "null")

# Rejection reasons for a cell, in evaluation order.
CELL_REJECTION_RULES = {
    "bad_label": "sale_date IS NULL",
    "missing_name": "vehicle_make IS NULL OR vehicle_model IS NULL",
    "empty_units": "cell = ''",
    "bad_units": "units_sold IS NULL",
}

HAS_NAME_COLUMNS = "array_contains(header, 'Make') AND array_contains(header, 'Model')"
NO_NEGATIVE_UNITS = gates.no_rows_match_rule("no_negative_units", "units_sold < 0")

# Parses a column label into the first day of its month, or null if the label is invalid.
MonthParser = Callable[[Column], Column]


def filter_csv_files(files: DataFrame) -> DataFrame:
    """Filter delivered or landed files to CSVs and add a `snapshot` column."""
    return files.filter("file_path LIKE '%.csv'").withColumn(
        "snapshot", folder("file_path")
    )


def landing_area(lake: Lake) -> LandingArea:
    return LandingArea(lake, "sales", SOURCE, _with_record_count)


def ingest(lake: Lake, deliveries: DataFrame) -> None:
    """Land the delivered CSV files and record them in the manifest; raise if there are none."""
    files = filter_csv_files(deliveries)
    if files.isEmpty():
        raise gates.GateError("sales delivery", "NO_FILES")
    landing_area(lake).land(files)


def list_latest_snapshots(files: DataFrame, count: int) -> list[str]:
    """Return the names of the latest `count` snapshots, newest first. Only file paths are read."""
    names = (
        filter_csv_files(files).select("snapshot").distinct().orderBy(desc("snapshot"))
    )
    return [row.snapshot for row in names.take(count)]


def filter_by_snapshots(files: DataFrame, snapshots: Sequence[str]) -> DataFrame:
    """Return the files in the given snapshots. The prefix filter lets the scan skip other file bodies."""
    prefix_filters = (col("file_path").startswith(name) for name in snapshots)
    matches_prefix = reduce(operator.or_, prefix_filters, lit(False))
    return filter_csv_files(files).filter(
        matches_prefix & col("snapshot").isin(snapshots)
    )


def get_latest_snapshot(files: DataFrame) -> DataFrame:
    return filter_by_snapshots(files, list_latest_snapshots(files, 1))


def validate_files(files: DataFrame) -> DataFrame:
    """Return each CSV file's `snapshot`, `size`, `record_count` and `is_valid` (has Make and Model columns)."""
    return _with_record_count(_with_header(files)).selectExpr(
        "snapshot",
        "file_path",
        "octet_length(body) AS size",
        "record_count",
        f"{HAS_NAME_COLUMNS} AS is_valid",
    )


def build_validation_report(files: DataFrame) -> DataFrame:
    """Count the files, rows and files missing Make or Model in each snapshot, and add a verdict."""
    return (
        validate_files(files)
        .groupBy("snapshot")
        .agg(*_build_validation_aggs())
        .withColumn("verdict", _build_verdict())
    )


def compute_snapshot_verdict(file_checks: DataFrame) -> DataFrame:
    """Aggregate a snapshot's `validate_files` results into a single `verdict` row."""
    return file_checks.agg(*_build_validation_aggs()).select(
        _build_verdict().alias("verdict")
    )


def enforce_valid(snapshot: DataFrame) -> None:
    """Raise unless the snapshot has files and rows, and every file has Make and Model columns."""
    gates.enforce_verdict(
        compute_snapshot_verdict(validate_files(snapshot)),
        col("verdict"),
        "sales snapshot",
    )


def unpivot_sheets(
    files: DataFrame, month_parser: MonthParser = label_month
) -> DataFrame:
    """Unpivot sheets to one row per sales cell, with null for any field that cannot be parsed.

    Each file is read using its own header, whose labels are parsed once per file rather than per cell.
    Files missing the Make or Model column are skipped.
    """
    header = col("header")
    column_metadata = F.transform(
        header,
        lambda label, position: struct(
            position.alias("position"),
            label.alias("label"),
            month_parser(label).alias("sale_date"),
        ),
    )
    layout = {
        "make_at": array_position(header, "Make").cast("int") - 1,
        "model_at": array_position(header, "Model").cast("int") - 1,
        "figures": F.filter(
            column_metadata, lambda column: ~column["label"].isin(*DESCRIPTIVE_COLUMNS)
        ),
    }
    row = col("row")
    vehicle_columns = {
        "vehicle_make": nullify_placeholders(
            cell_at(row, col("make_at")), NULL_PLACEHOLDERS
        ),
        "vehicle_model": nullify_placeholders(
            cell_at(row, col("model_at")), NULL_PLACEHOLDERS
        ),
    }
    lineage_columns = ["snapshot", "file_path", "row_no"]
    return (
        _with_header(files)
        .filter(HAS_NAME_COLUMNS)
        .select("snapshot", "file_path", "body", explode_records([layout]))
        .select("*", posexplode(data_lines(col("body"))).alias("rows_above", "line"))
        .selectExpr("*", "rows_above + 1 AS row_no")
        .withColumn("row", with_pushdown_barrier(split_raw_cells(col("line"))))
        .select(*lineage_columns, "figures", "row", explode_records([vehicle_columns]))
        .select(*lineage_columns, "row", *vehicle_columns, inline("figures"))
        .withColumn("cell", with_pushdown_barrier(cell_at(row, col("position"))))
        .withColumn("units_sold", with_pushdown_barrier(to_number(col("cell"))))
        .select(*lineage_columns, "label", *KEY, "cell", "units_sold")
    )


def figures(files: DataFrame, month_parser: MonthParser = label_month) -> DataFrame:
    """Return the `unpivot_sheets` rows with a non-null month, make, model and units. Duplicates are kept."""
    return (
        unpivot_sheets(files, month_parser)
        .select("snapshot", *KEY, "units_sold")
        .dropna()
    )


def clean(files: DataFrame, month_parser: MonthParser = label_month) -> DataFrame:
    """Deduplicate monthly sales figures. Conflicting units for the same vehicle and month are all kept."""
    deduplicated = figures(files, month_parser).select(*KEY, "units_sold").distinct()
    return deduplicated.withColumns(year_and_month("sale_date"))


def transform(
    lake: Lake, snapshot: DataFrame, month_parser: MonthParser = label_month
) -> DataFrame:
    """Overwrite the cleaned dataset with this snapshot, partitioned by year and month, and read it back."""
    return lake.dataset("cleaned/sales", PERIOD_COLUMNS).replace(
        clean(snapshot, month_parser)
    )


def quality_report(rows: DataFrame) -> DataFrame:
    return gates.check_rules(
        rows, [gates.NOT_EMPTY, NO_NEGATIVE_UNITS, gates.NO_DUPLICATE_ROWS]
    )


def cast_units_to_int(rows: DataFrame) -> DataFrame:
    """Round `units_sold` to the tables' integer type, dropping rows that overflow it."""
    rounded = rows.withColumn("units_sold", to_whole_number(col("units_sold")))
    return rounded.filter("units_sold IS NOT NULL")


def stage(lake: Lake, batch: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Append and return the rows whose vehicle and month are not staged yet."""
    staged = sales_in_scope(lake.table("stg_sales").read_or_empty(), batch)
    # Put the model first: the join sorts fastest when its leading key has high cardinality.
    new_rows = find_new_rows(
        cast_units_to_int(batch), staged, [*reversed(KEY), *PERIOD_COLUMNS]
    )
    return append_staged(lake, "stg_sales", new_rows, run_time)


def _with_record_count(files: DataFrame) -> DataFrame:
    return files.withColumn(
        "record_count", size(data_lines(col("body"))).cast("bigint")
    )


def _with_header(files: DataFrame) -> DataFrame:
    return repartition_files(filter_csv_files(files)).withColumn(
        "header", with_pushdown_barrier(header_names(col("body")))
    )


def _build_validation_aggs() -> list[Column]:
    return [
        F.count("*").alias("file_count"),
        F.sum("record_count").alias("row_count"),
        count_if(~col("is_valid")).alias("files_missing_columns"),
    ]


def _build_verdict() -> Column:
    return gates.verdict(
        NO_FILES="file_count = 0",
        EMPTY="row_count = 0",
        MISSING_COLUMNS="files_missing_columns > 0",
    )
