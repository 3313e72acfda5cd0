"""Recall feed: JSON files of nested records with no fixed schema.

Records are represented as arrays or maps of named fields. This avoids a schema inference pass
over all files, and new fields require no table schema changes.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    desc,
    expr,
    get,
    isnull,
    lit,
    lower,
    map_filter,
    posexplode,
    replace,
    sort_array,
    struct,
    to_json,
    when,
)

from forecourt.feeds.landing import (
    LandingArea,
    collect_distinct_days,
    repartition_files,
)
from forecourt.feeds.lookups import recalls_in_scope
from forecourt.feeds.staging import append_staged
from forecourt.functions.dates import utc_day
from forecourt.functions.documents import (
    JSON_OBJECT_SCHEMA,
    build_field_map,
    extract_first_array,
    is_well_formed,
    leaves,
    parse_document,
    extract_path,
    normalize_json_numbers,
)
from forecourt.functions.numbers import to_number
from forecourt.functions.paths import folder, extract_partition_value
from forecourt.functions.text import strip
from forecourt.operators import gates
from forecourt.operators.frames import explode_records, with_pushdown_barrier
from forecourt.operators.incremental import find_new_rows
from forecourt.runtime import run_concurrently
from forecourt.sources.datasets import Dataset
from forecourt.sources.lake import Lake

log = logging.getLogger(__name__)

SOURCE = "recall_records_json"
SKIPPED_FILES_PATH = "audit/recalls_skipped_files"
IDENTIFIER_COLUMNS = ("vehicle_make", "vehicle_model", "recall_id")
PARTITION_COLUMNS = ("year", "ingestion_date")

VALUE_KINDS = ("text", "number", "flag", "list")

# Array element schema used when records only need to be counted.
COUNT_ONLY_RECORD_SCHEMA = "struct<>"

# Fields whose names contain any of these keywords are parsed as numbers.
NUMERIC_FIELD_KEYWORDS = ("rating", "score", "year")

# Fields promoted to top-level columns (dots replaced with underscores), mapped to their types.
CORE_FIELDS = {
    "vehicle_make": "text",
    "vehicle_model": "text",
    "recall_id": "text",
    "model_year": "number",
    "component": "text",
    "safety_rating": "number",
    "safety_score": "number",
    "manufacturer_site_country": "text",
}


def filter_json_files(files: DataFrame) -> DataFrame:
    """Filter delivered or landed files to JSON record files, excluding metadata sidecars."""
    return files.filter(
        "file_path LIKE '%.json' AND file_path NOT LIKE '%.metadata.json'"
    )


def parse(files: DataFrame, record_schema: str = JSON_OBJECT_SCHEMA) -> DataFrame:
    """Parse each record file, adding `document`, `listed` (an array of `record_schema`) and `record_count`.

    The array is read from the document root, `results` or `Results`. The count is 0 if there is
    no such array. Both `document` and `record_count` are null for malformed files.
    """
    body = col("body")
    record_count = "if(document IS NULL, NULL, coalesce(array_size(listed), 0L))"
    return (
        repartition_files(filter_json_files(files))
        .withColumn("document", with_pushdown_barrier(parse_document(body)))
        .withColumn(
            "listed",
            extract_first_array(
                body, col("document"), ["", "results", "Results"], record_schema
            ),
        )
        .withColumn("record_count", expr(record_count))
    )


def counted(files: DataFrame) -> DataFrame:
    """Return record files with `record_count`. Landed files already have it and are not reparsed."""
    return (
        files
        if "record_count" in files.columns
        else parse(files, COUNT_ONLY_RECORD_SCHEMA)
    )


def get_landing_area(lake: Lake) -> LandingArea:
    return LandingArea(lake, "recalls", SOURCE, counted)


def ingest(lake: Lake, deliveries: DataFrame) -> DataFrame:
    """Land the delivered record files, overwriting their date partitions, and return the landed rows."""
    landed = get_landing_area(lake).land(filter_json_files(deliveries))
    save_latest_file_state(lake)
    return landed


def save_latest_file_state(lake: Lake) -> None:
    """Overwrite the `recalls_state` table with the manifest row of the most recently received file."""
    newest_first = (
        get_landing_area(lake)
        .manifest()
        .orderBy(desc("ingestion_timestamp_utc"), desc("file_path"))
    )
    lake.table("recalls_state").replace(newest_first.limit(1))


def compute_validation_counts(files: DataFrame) -> DataFrame:
    """Count record files, malformed files and records per folder."""
    by_folder = counted(files).groupBy(folder("file_path").alias("folder"))
    return by_folder.agg(
        expr("count(*) AS file_count"),
        expr("count_if(record_count IS NULL) AS malformed_files"),
        expr("coalesce(sum(record_count), 0) AS record_count"),
    )


def sum_validation_counts(counts: DataFrame) -> DataFrame:
    """Sum the output of `compute_validation_counts` across all folders."""
    names = ("file_count", "malformed_files", "record_count")
    return counts.selectExpr(*(f"coalesce(sum({name}), 0) AS {name}" for name in names))


def verdict(skip_malformed: bool = False) -> Column:
    return gates.verdict(
        NO_FILES="file_count = 0",
        MALFORMED="false" if skip_malformed else "malformed_files > 0",
        EMPTY="record_count = 0",
    )


def enforce_valid(files: DataFrame, skip_malformed: bool = False) -> None:
    """Raise if there are no record files, no records, or any malformed files (unless `skip_malformed` is set)."""
    totals = sum_validation_counts(compute_validation_counts(files))
    gates.enforce_verdict(totals, verdict(skip_malformed), "recall files")


def extract_records() -> Column:
    """Extract the objects in a parsed file's record array, or the root object if it has no results key."""
    document = col("document")
    has_no_results_key = coalesce(
        extract_path(document, ".results", "variant"),
        extract_path(document, ".Results", "variant"),
    ).isNull()
    root_record = when(
        has_no_results_key, array(extract_path(document, "", JSON_OBJECT_SCHEMA))
    )
    return array_compact(coalesce("listed", root_record))


def records(
    parsed: DataFrame, include_keys: Collection[str] | None = None
) -> DataFrame:
    """Explode parsed files into one row per record, with its file, position, partition columns and raw `leaves`.

    `year` comes from the file path (0 if missing), never from the record. `include_keys` limits
    flattening to the given top-level keys, which must be lowercase.
    """
    year = coalesce(
        extract_partition_value("file_path", "year").try_cast("int"), lit(0)
    )
    record = col("record")
    if include_keys is not None:
        record = map_filter(
            record, lambda name, _value: lower(name).isin(*sorted(include_keys))
        )
    return (
        parsed.withColumns({"year": year, "ingestion_date": utc_day("received_at")})
        .select(
            "file_path",
            *PARTITION_COLUMNS,
            posexplode(extract_records()).alias("position", "record"),
        )
        .withColumn("leaves", with_pushdown_barrier(leaves(record)))
        .selectExpr(
            "file_path", "position + 1 AS record_no", *PARTITION_COLUMNS, "leaves"
        )
    )


def clean_fields(raw_leaves: Column) -> Column:
    """Normalize a record's `leaves` into `(field, text, number, flag, list)` structs, sorted by field.

    Exactly one of the four values is set, with lists stored as JSON strings. Null fields are
    dropped, so two records are equal if and only if their arrays are equal.
    """

    def clean_leaf(leaf: Column) -> Column:
        name, value = leaf["name"], leaf["value"]

        def build_field(**values_by_kind: Column) -> Column:
            values = (lit(values_by_kind.get(kind)).alias(kind) for kind in VALUE_KINDS)
            return struct(name.alias("field"), *values)

        is_number = reduce(
            operator.or_,
            map(name.contains, NUMERIC_FIELD_KEYWORDS),
            leaf["kind"] == "number",
        )
        # Adding 0.0 normalizes -0.0 to 0.0.
        return (
            when(is_number, build_field(number=to_number(strip(value)) + 0.0))
            .when(
                leaf["kind"] == "list", build_field(list=normalize_json_numbers(value))
            )
            .when(leaf["kind"] == "flag", build_field(flag=value == "true"))
            .otherwise(build_field(text=strip(value)))
        )

    def has_value(field: Column) -> Column:
        return reduce(operator.or_, (field[kind].isNotNull() for kind in VALUE_KINDS))

    return sort_array(F.filter(F.transform(raw_leaves, clean_leaf), has_value))


def build_field_columns(
    raw_leaves: Column, field_kinds: Mapping[str, str]
) -> dict[str, Column]:
    """Build a cleaned, typed column from a record's `leaves` for each field in `field_kinds`.

    `text` converts any value to a string, `prose` accepts only JSON strings, and `number` allows quoted numbers.
    """
    names = F.transform(
        raw_leaves["name"], lambda name: replace(name, lit("."), lit("_"))
    )
    columns = {}
    for name, kind in field_kinds.items():
        leaf = get(raw_leaves, array_position(names, name).cast("int") - 1)
        text = strip(
            when(leaf["kind"] == "text", leaf["value"])
            if kind == "prose"
            else leaf["value"]
        )
        columns[name] = to_number(text) if kind == "number" else text
    return columns


def select_fields(files: DataFrame, field_kinds: Mapping[str, str]) -> DataFrame:
    """Select each record's file path, ingestion date and requested fields, converting empty strings to null."""
    # Any underscore may be a nesting separator, so each prefix is a candidate top-level key.
    top_level_keys = {
        prefix
        for name in field_kinds
        for prefix in accumulate(name.split("_"), "{}_{}".format)
    }
    field_exprs = [
        name if kind == "number" else f"nullif({name}, '') AS {name}"
        for name, kind in field_kinds.items()
    ]
    flattened = records(parse(files), top_level_keys).select(
        "*", explode_records([build_field_columns(col("leaves"), field_kinds)])
    )
    return flattened.selectExpr("file_path", "ingestion_date", *field_exprs)


def select_text_fields(files: DataFrame, *names: str) -> DataFrame:
    return select_fields(files, dict.fromkeys(names, "text"))


def get_dedup_fields(raw_leaves: Column) -> Column:
    """Return the cleaned fields used for deduplication: all except `year`, which the file path overrides."""
    return clean_fields(F.filter(raw_leaves, lambda leaf: leaf["name"] != "year"))


def fingerprint(record: Column) -> Column:
    """Serialize a record from `extract_records` to a key that matches only for records equal after cleaning."""
    return to_json(get_dedup_fields(leaves(record)))


def clean(files: DataFrame) -> DataFrame:
    """Clean and deduplicate each day's records, returning the core columns and a `fields` map of all fields."""
    raw_leaves = col("leaves")
    deduplicated = (
        records(parse(files))
        .withColumns(
            {
                **build_field_columns(raw_leaves, CORE_FIELDS),
                "fields": get_dedup_fields(raw_leaves),
            }
        )
        .select(*CORE_FIELDS, *PARTITION_COLUMNS, "fields")
        .distinct()
    )
    values = F.transform("fields", lambda field: field.dropFields("field"))
    return deduplicated.withColumn(
        "fields", build_field_map(col("fields.field"), values)
    )


def report_skipped_files(lake: Lake, files: DataFrame) -> None:
    """Write the list of a batch's malformed files to the lake's audit area."""
    is_malformed = (
        isnull("record_count")
        if "record_count" in files.columns
        else ~is_well_formed(col("body"))
    )
    malformed = (
        filter_json_files(files).filter(is_malformed).select("file_path", "received_at")
    )
    if count := lake.publish(SKIPPED_FILES_PATH, malformed.hint("rebalance")).count():
        log.warning(
            "skipped %d malformed record files, listed in %s",
            count,
            lake.path(SKIPPED_FILES_PATH),
        )


def get_cleaned_dataset(lake: Lake) -> Dataset:
    return lake.dataset("cleaned/recalls", PARTITION_COLUMNS)


def transform(
    lake: Lake, files: DataFrame, days: Sequence[date] | None = None
) -> DataFrame:
    """Overwrite only the partitions for `days` with cleaned records; return distinct core and partition values."""
    days = (
        collect_distinct_days(filter_json_files(files), "received_at")
        if days is None
        else days
    )
    steps = [
        lambda: get_cleaned_dataset(lake).replace_days(
            clean(files), "ingestion_date", days
        ),
        lambda: report_skipped_files(lake, files),
    ]
    written, _ = run_concurrently(lake.spark, steps)
    return written.select(*CORE_FIELDS, *PARTITION_COLUMNS).distinct()


def quality_report(rows: DataFrame) -> DataFrame:
    rules = [
        gates.NOT_EMPTY,
        gates.has_column_rule(rows, "year"),
        gates.NO_DUPLICATE_ROWS,
    ]
    return gates.check_rules(rows, rules)


def stage(lake: Lake, batch: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Append and return the recalls not yet staged for their year, each with its earliest ingestion date."""
    key_columns = (*IDENTIFIER_COLUMNS, "year")
    staged = recalls_in_scope(lake.table("stg_recalls").read_or_empty(), batch)
    deduplicated = batch.groupBy(*key_columns).agg(
        F.min("ingestion_date").alias("ingestion_date")
    )
    new_rows = find_new_rows(
        deduplicated, staged, key_columns, nullable=IDENTIFIER_COLUMNS
    )
    return append_staged(lake, "stg_recalls", new_rows, run_time)
