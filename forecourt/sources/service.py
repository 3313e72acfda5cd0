"""HTTP client for the economic series service. Requests are sent from the executors."""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_micros, xxhash64

from forecourt.runtime import materialize

URL_SETTING = "spark.forecourt.series.url"
CONNECTIONS_SETTING = "spark.forecourt.series.connections"
API_KEY_ENV_VAR = "SERIES_API_KEY"

RESPONSE_DDL = "series_id string, since date, micros bigint, http_status int, body string, error string"
RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "series_id": pa.string(),
        "since": pa.date32(),
        "micros": pa.int64(),
        "http_status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class HttpService:
    """Sends one GET request to `url` for each `(series_id, since)` row of a DataFrame.

    At most `connections` requests run concurrently, regardless of cluster size. The API key is read
    from the executors' environment, so it never appears in a query plan. A request with no response
    gets a null status and the exception type in `error`, and does not affect other requests.
    """

    url: str | None
    connections: int = 16
    timeout_seconds: float = 30
    open_url: Callable[..., Any] = urlopen

    @classmethod
    def from_settings(cls, spark: SparkSession) -> HttpService:
        connections = int(spark.conf.get(CONNECTIONS_SETTING, str(cls.connections)))
        return cls(spark.conf.get(URL_SETTING, None), connections)

    def __call__(self, requests: DataFrame) -> DataFrame:
        """Send the requests eagerly and materialize the responses, so later actions do not resend them."""
        num_partitions = min(
            self.connections, requests.sparkSession.sparkContext.defaultParallelism
        )
        responses = (
            requests.select("series_id", "since")
            .repartition(num_partitions, "series_id")
            .mapInArrow(self._sender(), RESPONSE_DDL)
            .withColumn("fetched_at", timestamp_micros("micros"))
            .withColumn("fetch_id", xxhash64("series_id", "micros"))
        )
        return materialize(responses.drop("micros"), "answers")

    def _sender(self) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Build the task function. It captures only plain values, so executors do not need this library."""
        url = self.url
        timeout = self.timeout_seconds
        open_url = self.open_url

        def send_request(request: dict[str, Any]) -> dict[str, Any]:
            if not url:
                return {"error": f"{URL_SETTING} is not set"}
            parameters = {
                "series_id": request["series_id"],
                "observation_start": request["since"],
                "file_type": "json",
                "api_key": os.environ.get(API_KEY_ENV_VAR),
            }
            query = urlencode(
                {name: value for name, value in parameters.items() if value}
            )
            try:
                with open_url(
                    f"{url}{'&' if '?' in url else '?'}{query}", timeout=timeout
                ) as response:
                    body = response.read().decode(errors="replace")
                    return {"http_status": response.status or 200, "body": body}
            except HTTPError as http_error:
                return {"http_status": http_error.code, "error": str(http_error.reason)}
            except (OSError, HTTPException) as error:
                # Record only the exception type: its message may contain the URL and leak the API key.
                return {"error": type(error).__name__}

        def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for request in batch.to_pylist():
                    row = {
                        **request,
                        "micros": time.time_ns() // 1000,
                        **send_request(request),
                    }
                    yield pa.RecordBatch.from_pylist([row], RESPONSE_ARROW_SCHEMA)

        return send_batches
