"""Spark session settings that bound the memory usage of the corpus operators."""

from __future__ import annotations

from pyspark.sql import SparkSession

from forecourt.session import apply_job_settings

CORPUS_SETTINGS = {
    # Several copies of each batch are held off-heap and in Python. Spark's default is 64 MB.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def apply_corpus_settings(spark: SparkSession) -> None:
    apply_job_settings(spark)
    for name, value in CORPUS_SETTINGS.items():
        spark.conf.set(name, value)
