"""Expressions for parsing CSV text stored in a column.

`from_csv` requires one schema for all rows, but each sheet has its own header. These
expressions split a line into a variable-length array of cells instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

BYTE_ORDER_MARK = "\ufeff"
CELL_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'


def header_names(body: Column) -> Column:
    first_line = regexp_replace(
        substring_index(body, "\n", 1), rf"\A{BYTE_ORDER_MARK}|\r\z", ""
    )
    return transform(split_raw_cells(first_line), unquote)


def data_lines(body: Column) -> Column:
    """Return the non-empty lines after the header."""
    after_header = substr(body, length(substring_index(body, "\n", 1)) + 2)
    return array_remove(split(replace(after_header, lit("\r\n"), lit("\n")), "\n"), "")


def split_raw_cells(line: Column) -> Column:
    """Split a CSV line into raw cells, preserving quotes."""
    quote_aware_cells = regexp_extract_all(concat(line, lit(",")), lit(CELL_AND_COMMA))
    return when(line.contains('"'), quote_aware_cells).otherwise(split(line, ","))


def unquote(cell: Column) -> Column:
    is_quoted = cell.startswith('"') & cell.endswith('"') & (length(cell) > 1)
    inner = substring(cell, 2, length(cell) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(cell)


def cell_at(cells: Column, index: Column) -> Column:
    """Return the unquoted cell at a zero-based index into `split_raw_cells`, or an empty string if out of range."""
    return unquote(coalesce(get(cells, index), lit("")))
