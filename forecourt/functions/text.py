"""Expressions for cleaning names and free text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    regexp_replace,
    substring,
    trim,
    when,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; `trim` only removes ASCII spaces.

    Searching the whitespace list is slow, so text with printable ASCII at both ends is returned unchanged.
    """
    last_byte = substring(text.cast("binary"), -1, 1)
    has_printable_ends = text.between("!", "~") & last_byte.between(
        lit(b"!"), lit(b"~")
    )
    return when(has_printable_ends, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def nullify_placeholders(text: Column, placeholders: Sequence[str]) -> Column:
    """Replace missing-value placeholders with null."""
    return when(~text.isin(*placeholders), text)


def fold_name(name: Column) -> Column:
    """Normalize a name for matching: lowercase it, collapse whitespace and hyphens to single spaces, and trim."""
    return trim(regexp_replace(lower(name), f"[{WHITE_SPACE}-]+", " "))
