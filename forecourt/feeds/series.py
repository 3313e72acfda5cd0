"""The economic series feed: JSON responses that each contain the dated observations of one series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    desc,
    expr,
    inline,
    schema_of_variant,
    when,
)

from forecourt.feeds.landing import collect_distinct_days
from forecourt.feeds.lookups import series_in_scope, series_scopes
from forecourt.feeds.staging import append_staged
from forecourt.functions.dates import is_in_days, to_iso_date, utc_day, year_and_month
from forecourt.functions.documents import (
    extract_first_array,
    starts_with_json_object,
    parse_document,
)
from forecourt.functions.numbers import to_number
from forecourt.operators import gates
from forecourt.operators.frames import explode_records, with_pushdown_barrier
from forecourt.operators.incremental import find_new_rows, deduplicate_by_key
from forecourt.runtime import materialize, spread
from forecourt.schemas import DELIVERY_SCHEMAS, to_ddl
from forecourt.sources.datasets import Dataset
from forecourt.sources.lake import Lake

KEY = ("series_id", "observation_date")
LANDING_KEY = ("series_id", "ingest_date")

# Validation metadata, stored with each landed payload so validation need not parse the body again.
VALIDATION_COLUMNS = {
    "status": "string",
    "record_count": "bigint",
    "lacks_date": "boolean",
    "lacks_value": "boolean",
}
LANDED_PAYLOAD_SCHEMA = {
    **DELIVERY_SCHEMAS["series_responses"],
    **VALIDATION_COLUMNS,
    "ingest_date": "date",
}

# Schemas for a single observation. String fields read quoted and unquoted numbers alike. Variant
# fields preserve JSON types and distinguish null from missing. The empty struct is enough for
# counting observations, and twice as fast.
STRING_OBSERVATION_SCHEMA = "struct<date:string,value:string>"
VARIANT_OBSERVATION_SCHEMA = "struct<date:variant,value:variant>"
COUNT_ONLY_OBSERVATION_SCHEMA = "struct<>"

IS_PAYLOAD = "http_status < 400 AND body IS NOT NULL"


def parse(responses: DataFrame, schema: str = STRING_OBSERVATION_SCHEMA) -> DataFrame:
    """Parse each response, adding `observations`, `record_count` and `status`.

    The status is FAILED unless the response is a payload containing a well-formed JSON object. It is
    SUCCESS if that object has observations, and NO_NEW_DATA otherwise.
    """
    body, document = col("body"), col("document")
    parsed = when(
        expr(IS_PAYLOAD) & starts_with_json_object(body), parse_document(body)
    )
    status = """CASE WHEN document IS NULL THEN 'FAILED'
                     WHEN record_count > 0 THEN 'SUCCESS' ELSE 'NO_NEW_DATA' END"""
    return (
        responses.withColumn("document", with_pushdown_barrier(parsed))
        .withColumn(
            "observations",
            with_pushdown_barrier(
                extract_first_array(body, document, ["observations"], schema)
            ),
        )
        .withColumn(
            "record_count", expr("bigint(coalesce(array_size(observations), 0))")
        )
        .withColumns({"status": expr(status), "ingest_date": utc_day("fetched_at")})
        .drop("document")
    )


def get_latest_responses(responses: DataFrame, *keys: str) -> DataFrame:
    return deduplicate_by_key(responses, keys, [desc("fetched_at"), desc("fetch_id")])


def profile(responses: DataFrame) -> DataFrame:
    """Return each response's `VALIDATION_COLUMNS` and its min and max date strings, compared as text."""
    date_strings = F.filter(
        "observations.date", lambda value: schema_of_variant(value) == "STRING"
    )
    return (
        _with_validation_columns(responses)
        .withColumn("dates", array_remove(date_strings.cast("array<string>"), ""))
        .selectExpr(
            "fetch_id",
            *LANDING_KEY,
            "fetched_at",
            *VALIDATION_COLUMNS,
            "array_min(dates) AS min_date",
            "array_max(dates) AS max_date",
        )
    )


def ingest(
    lake: Lake, responses: DataFrame, days: Sequence[date] | None = None
) -> DataFrame:
    """Land the latest successful payload for each series and day, and audit every response.

    Deduplication includes already landed payloads, so a late-arriving payload never overwrites a newer one.
    Returns the audit rows, which are also written to `fetch_history`. `days` are the fetch dates, if known.
    """
    days = collect_distinct_days(responses, "fetched_at") if days is None else days
    profiled = materialize(profile(responses), "fetch-profile")
    existing = landed_payloads(lake, days)
    dedup_columns = ["fetch_id", *LANDING_KEY, "fetched_at"]
    candidates = (
        profiled.filter("status = 'SUCCESS'")
        .select(dedup_columns)
        .union(existing.select(dedup_columns))
    )
    latest = get_latest_responses(candidates, *LANDING_KEY).selectExpr(
        "fetch_id", "true AS landed"
    )
    # Materialize, because `latest` reads files that are about to be overwritten.
    flagged = materialize(
        profiled.join(latest, "fetch_id", "left").fillna({"landed": False}),
        "fetch-audit",
    )

    to_land = flagged.filter("landed")
    # Force a shuffle join: bodies compress so well that file size is a poor estimate of broadcast size.
    payloads = responses.join(
        to_land.select("fetch_id", *VALIDATION_COLUMNS, "ingest_date").hint(
            "shuffle_hash"
        ),
        "fetch_id",
    )
    unchanged = find_new_rows(existing, to_land, LANDING_KEY, unique=True)
    _raw(lake).write_partitions(
        payloads.select(*LANDED_PAYLOAD_SCHEMA).union(unchanged), len(days)
    )

    history = lake.table("fetch_history")
    audit = flagged.withColumnRenamed("fetched_at", "ingestion_timestamp_utc").select(
        *history.columns
    )
    history.append(
        find_new_rows(audit, history.read_or_empty(), ["fetch_id"], unique=True)
    )
    return audit


def landed_payloads(lake: Lake, days: Sequence[date] | None = None) -> DataFrame:
    """Read the landed payloads, optionally filtered to the given ingest dates."""
    landed = _raw(lake).read(to_ddl(LANDED_PAYLOAD_SCHEMA))
    return landed if days is None else landed.filter(is_in_days("ingest_date", days))


def build_validation_report(responses: DataFrame) -> DataFrame:
    """Return payload counts, validation failure counts and a verdict for each series."""
    return (
        _with_validation_columns(responses)
        .groupBy("series_id")
        .agg(*_build_validation_aggs())
        .withColumn("verdict", _build_verdict())
    )


def enforce_valid(responses: DataFrame) -> None:
    """Apply the `build_validation_report` rules across all payloads and raise on the first failure."""
    gates.enforce_verdict(
        _with_validation_columns(responses).agg(*_build_validation_aggs()),
        _build_verdict(),
        "series payloads",
    )


def extract_typed_observations(parsed: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode to one row per observation, with null for any date or value that cannot be parsed."""
    typed_columns = {
        "observation_date": to_iso_date(col("date")),
        "value": to_number(col("value")),
    }
    return parsed.select(*keep_columns, inline("observations")).select(
        *keep_columns, explode_records([typed_columns])
    )


def extract_valid_observations(parsed: DataFrame, *keep_columns: str) -> DataFrame:
    """Return the `extract_typed_observations` rows that have a valid date and a finite value."""
    return extract_typed_observations(parsed, *keep_columns).dropna(
        subset=["observation_date", "value"]
    )


def extract_daily_observations(responses: DataFrame) -> DataFrame:
    """Extract observations from the latest successful response per series and day, without landing it."""
    successes = parse(spread(responses)).filter("status = 'SUCCESS'")
    return extract_valid_observations(
        get_latest_responses(successes, *LANDING_KEY), *LANDING_KEY
    )


def extract_landed_observations(landed: DataFrame) -> DataFrame:
    """Extract observations from landed payloads, which are unique per series and day and need no shuffle."""
    return extract_valid_observations(parse(spread(landed)), *LANDING_KEY)


def cleaned_dataset(lake: Lake) -> Dataset:
    """Return the dataset of typed observations, partitioned by ingest date.

    Partitioning by series and month would leave only a row or two per partition. Files are sorted instead,
    so filters on series, year and month can skip data using page statistics.
    """
    return lake.dataset("cleaned/series", ("ingest_date",), sort_by=KEY)


def write_cleaned(
    lake: Lake, observations: DataFrame, days: Sequence[date], by_day: bool = False
) -> DataFrame:
    """Write the observations fetched on `days` and read them back. Other partitions are unchanged."""
    rows = gates.require_columns(observations, [*KEY, "value"], "cleaned series")
    with_period = rows.withColumns(year_and_month("observation_date"))
    return cleaned_dataset(lake).replace_days(with_period, "ingest_date", days, by_day)


def transform(lake: Lake, landed: DataFrame, days: Sequence[date]) -> DataFrame:
    return write_cleaned(lake, extract_landed_observations(landed), days, by_day=True)


def quality_report(rows: DataFrame) -> DataFrame:
    rules = [
        gates.NOT_EMPTY,
        gates.no_rows_match_rule("no_null_values", "value IS NULL OR isnan(value)"),
        gates.not_all_rows_match_rule("not_all_zero", "value = 0"),
    ]
    return gates.check_rules(rows, rules)


def stage(lake: Lake, batch: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Append and return the first published version of each observation that is not staged yet."""
    staged = series_in_scope(
        lake.table("stg_series").read_or_empty(), series_scopes(batch)
    )
    new_rows = find_new_rows(batch.dropna(subset=list(KEY)), staged, KEY)
    # The window reuses the join's partitioning and sort order, so the batch is shuffled only once.
    first_ingest_date = F.min("ingest_date").over(Window.partitionBy(*KEY))
    first_published = new_rows.withColumn("first_day", first_ingest_date).filter(
        "ingest_date = first_day"
    )
    return append_staged(lake, "stg_series", first_published, run_time)


def _raw(lake: Lake) -> Dataset:
    return lake.dataset("raw/series", ("ingest_date",), sort_by=("series_id",))


def _with_validation_columns(responses: DataFrame) -> DataFrame:
    """Add the `VALIDATION_COLUMNS` unless they are already present."""
    if VALIDATION_COLUMNS.keys() <= set(responses.columns):
        return responses
    missing_field_sql = (
        "record_count > 0 AND NOT exists(observations, sent -> sent.{} IS NOT NULL)"
    )
    missing_flags = {
        f"lacks_{name}": expr(missing_field_sql.format(name))
        for name in ("date", "value")
    }
    return parse(spread(responses), VARIANT_OBSERVATION_SCHEMA).withColumns(
        missing_flags
    )


def _build_validation_aggs() -> list[Column]:
    count_exprs = {
        "payloads": f"count_if({IS_PAYLOAD})",
        "malformed": f"count_if({IS_PAYLOAD} AND status = 'FAILED')",
        "observations": "sum(record_count)",
        "lacking_date": "count_if(lacks_date)",
        "lacking_value": "count_if(lacks_value)",
    }
    return [expr(sql).alias(name) for name, sql in count_exprs.items()]


def _build_verdict() -> Column:
    return gates.verdict(
        NO_FILES="payloads = 0",
        MALFORMED="malformed > 0",
        MISSING_COLUMNS="lacking_date + lacking_value > 0",
        EMPTY="observations = 0",
    )
