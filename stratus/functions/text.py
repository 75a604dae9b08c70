"""Text expressions: fixed-width cuts, blank stripping and empty-to-null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(c: Column) -> Column:
    """NULL for an empty string, the value otherwise."""
    return F.nullif(c, F.lit(""))


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing spaces and tabs (``trim`` would leave tabs)."""
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")


def blank_to_null(c: Column) -> Column:
    """Strip spaces and tabs at both ends; an empty result becomes NULL."""
    return empty_to_null(strip_blanks(c))


def cut_field(line: Column, start: int, end: int) -> Column:
    """Characters ``[start, end)`` of ``line`` (0-based), stripped; NULL when blank.

    A range beyond the end of a short line yields an empty string and so NULL.
    """
    return blank_to_null(F.substring(line, start + 1, end - start))
