"""Expressions for extracting components of slash-separated file paths."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, substring_index


def file_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def folder(path: Column | str) -> Column:
    """Return the parent directory, or an empty string if the path has no slash."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def extract_partition_value(path: Column | str, key: str) -> Column:
    """Return the value of the first `key=value` partition directory, or an empty string if there is none."""
    return regexp_extract(path, rf"(?:\A|/){re.escape(key)}=([^/]*)/", 1)
