"""Jobs that process the recall record files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    inline,
    size,
    transform,
)

from forecourt.feeds import recalls
from forecourt.functions.documents import build_field_map
from forecourt.runtime import materialize
from forecourt.sources.lake import Lake

# Recall fields that staging omits, mapped to the types they are parsed as.
RECALL_DETAILS = {
    "component": "prose",
    "summary": "prose",
    "remedy_action": "prose",
    "units_affected": "number",
    "safety_rating": "number",
}


def records_ingest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land the record files unchanged by UTC date and return the manifest with the latest file flagged."""
    lake = Lake.open(spark, data_dir, lake_dir)
    recalls.ingest(lake, lake.read("record_files"))
    is_latest = (
        col("file_path") == lake.read("recalls_state").select("file_path").scalar()
    )
    return (
        recalls.get_landing_area(lake)
        .manifest()
        .drop("source")
        .withColumn("is_latest", is_latest)
    )


def records_validate(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Check that record files are well-formed and contain records, per folder and for the whole feed.

    This job only reports. The gate that stops the feed is `feeds.recalls.enforce_valid`.
    """
    files_df = Lake.open(spark, data_dir, lake_dir).read("record_files")
    counts_df = materialize(
        recalls.compute_validation_counts(files_df), "record-counts"
    )
    feed_verdict = (
        recalls.sum_validation_counts(counts_df).select(recalls.verdict()).scalar()
    )
    return counts_df.withColumns(
        {"verdict": recalls.verdict(), "feed_verdict": feed_verdict}
    )


def records_transform(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Flatten, clean and store the records of all readable files; return their core columns, deduplicated."""
    lake = Lake.open(spark, data_dir, lake_dir)
    return recalls.transform(lake, lake.read("record_files"))


def recalls_quality_gate(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Check that staged recalls are non-empty, have a year column and contain no duplicate rows.

    Pass the report to `operators.gates.enforce_rules` to stop a load at the first failed rule.
    """
    staging_table = Lake.open(spark, data_dir, lake_dir).table("stg_recalls")
    return recalls.quality_report(staging_table.read_as_stored())


def recalls_staging_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append the recalls that are not yet staged for their year, and return them."""
    lake = Lake.open(spark, data_dir, lake_dir)
    return recalls.stage(lake, records_transform(spark, data_dir, lake.root))


def records_flatten_fields(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Flatten every record into one row per cleaned field, regardless of field name or nesting depth."""
    files_df = Lake.open(spark, data_dir, lake_dir).read("record_files")
    return (
        recalls.records(recalls.parse(files_df))
        .select("file_path", "record_no", inline(recalls.clean_fields(col("leaves"))))
        .selectExpr(
            "file_path",
            "record_no",
            "field",
            "coalesce(text, string(flag)) AS text_value",
            "number AS number_value",
            "json_array_length(list) AS list_size",
        )
    )


def records_schema_drift(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Union the daily snapshots by field name and count the records that populate each field per day.

    The combined records are written to `history/recall_records` without cleaning. Their fields are
    stored as a map, so a field missing from a record reads as null.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    field_map = build_field_map(col("leaves.name"), col("leaves.value")).alias("fields")
    records_df = recalls.records(recalls.parse(lake.read("record_files")))
    history_df = lake.publish(
        "history/recall_records",
        records_df.select("file_path", "record_no", "ingestion_date", field_map),
    )

    # Both collect_list results below are bounded at one entry per calendar day.
    daily_counts_df = history_df.groupBy("ingestion_date").agg(
        count("*").alias("records")
    )
    daily_counts_array = daily_counts_df.selectExpr(
        "collect_list(struct(ingestion_date, records))"
    ).scalar()
    return (
        history_df.selectExpr("ingestion_date", "explode(map_keys(fields)) AS field")
        .groupBy("field", "ingestion_date")
        .count()
        .groupBy("field")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(ingestion_date, count))) AS filled_on"
            ),
            expr("min(ingestion_date) AS first_seen"),
            expr("max(ingestion_date) AS last_seen"),
        )
        .withColumn("days", daily_counts_array)
        .selectExpr("*", "inline(days)")
        .withColumn("filled", expr("coalesce(filled_on[ingestion_date], 0)"))
        .select(
            "field", "ingestion_date", "records", "filled", "first_seen", "last_seen"
        )
    )


def records_cleaning_counts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count each file's records before and after deduplication within the file.

    Each file is a single row, so deduplicating it needs no shuffle.
    """
    files_df = Lake.open(spark, data_dir, lake_dir).read("record_files")
    fingerprints = transform(recalls.extract_records(), recalls.fingerprint)
    return (
        recalls.parse(files_df)
        .withColumn("cleaned", coalesce(fingerprints, array()))
        .selectExpr(
            "file_path",
            "document IS NOT NULL AS readable",
            "bigint(size(cleaned)) AS rows_before",
            "bigint(size(array_distinct(cleaned))) AS rows_after",
        )
        .selectExpr("*", "rows_before - rows_after AS rows_removed")
    )


def recall_snapshot_consolidate(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge all daily snapshots into one current record per vehicle and recall in `marts/current_recalls`.

    Each detail field takes its latest non-null value, with same-day ties going to the smallest. A field missing
    from a later record therefore keeps its earlier value, and recalls absent from later snapshots are retained.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    latest_value_template = "(min(struct(-unix_date(ingestion_date), {0})) FILTER (WHERE {0} IS NOT NULL)).{0} AS {0}"
    current_df = (
        recalls.select_fields(
            lake.read("record_files"),
            dict.fromkeys(recalls.IDENTIFIER_COLUMNS, "text") | RECALL_DETAILS,
        )
        .dropna(subset=recalls.IDENTIFIER_COLUMNS)
        .groupBy(*recalls.IDENTIFIER_COLUMNS)
        .agg(
            F.min("ingestion_date").alias("first_seen"),
            F.max("ingestion_date").alias("last_seen"),
            # Dates have low cardinality, so collect_set is safe and avoids the extra shuffle of a distinct count.
            size(collect_set("ingestion_date")).cast("bigint").alias("days_seen"),
            *(expr(latest_value_template.format(name)) for name in RECALL_DETAILS),
        )
    )
    return lake.publish("marts/current_recalls", current_df)


def manufacturer_directory(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish make and recall counts and first and last seen dates per manufacturer and country.

    Staging keeps only a recall's vehicle, so `marts/manufacturers` is the only list of manufacturers.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    field_names = (
        "manufacturer_name",
        "manufacturer_site_country",
        "vehicle_make",
        "recall_id",
    )
    manufacturers_df = (
        recalls.select_text_fields(lake.read("record_files"), *field_names)
        .withColumnsRenamed(
            {
                "manufacturer_name": "manufacturer",
                "manufacturer_site_country": "country",
            }
        )
        .filter("manufacturer IS NOT NULL")
        .groupBy("manufacturer", "country")
        .agg(
            count_distinct("vehicle_make").alias("makes"),
            count_distinct("recall_id").alias("recalls"),
            F.min("ingestion_date").alias("first_seen"),
            F.max("ingestion_date").alias("last_seen"),
        )
    )
    return lake.publish("marts/manufacturers", manufacturers_df)
