"""Incremental fetching of observations from a series service."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline_outer, struct, transform

from forecourt.feeds import series
from forecourt.functions.dates import to_iso_date
from forecourt.functions.numbers import to_number

# Takes a DataFrame of requests (series_id, since) and returns it with the response columns added.
Service = Callable[[DataFrame], DataFrame]


def build_incremental_requests(series_ids: DataFrame, staged: DataFrame) -> DataFrame:
    """Build one request per series, with `since` set to its latest staged date, or null if it has none."""
    watermarks = staged.groupBy("series_id").agg(
        F.max("observation_date").alias("since")
    )
    return (
        series_ids.select("series_id")
        .dropna()
        .distinct()
        .join(watermarks, "series_id", "left")
    )


def make_replay_service(responses: DataFrame) -> Service:
    """Create a service that returns the latest recorded response for each requested series."""
    # Use a sort-merge join: bodies compress so well that file size cannot tell whether a broadcast is safe.
    latest = series.get_latest_responses(responses, "series_id").hint("merge")
    return lambda requests: requests.join(latest, "series_id", "left")


def fetch_observations(requests: DataFrame, service: Service) -> DataFrame:
    """Fetch the valid observations dated on or after each request's `since`.

    A request with no such observations produces a single row with `status` set to FAILED or
    NO_NEW_DATA.
    """
    typed_observations = transform(
        "observations",
        lambda observation: struct(
            to_iso_date(observation["date"]).alias("observation_date"),
            to_number(observation["value"]).alias("value"),
        ),
    )
    filter_expr = """filter(typed, one -> one.value IS NOT NULL
                AND one.observation_date >= coalesce(since, one.observation_date))"""
    status_expr = (
        "if(status = 'SUCCESS' AND value IS NULL, 'NO_NEW_DATA', status) AS status"
    )
    return (
        series.parse(service(requests))
        .withColumn("typed", typed_observations)
        .select("series_id", "since", "status", inline_outer(expr(filter_expr)))
        .selectExpr("series_id", "since", status_expr, "observation_date", "value")
    )
