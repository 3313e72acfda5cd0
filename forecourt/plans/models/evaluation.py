"""Reporting of model evaluation metrics on held-out data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from forecourt.sources.lake import Lake

log = logging.getLogger(__name__)


def report_quality(lake: Lake, model_name: str, metrics: DataFrame) -> None:
    """Write a single row of held-out metrics to `models/<model_name>_quality` and log it."""
    published = lake.publish(f"models/{model_name}_quality", metrics)
    log.info("held-out quality of %s: %s", model_name, published.first().asDict())
