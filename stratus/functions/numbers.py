"""Strict and lenient numeric parsing of text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any measurement text; parsing through a decimal rejects
# 'NaN', 'Infinity' and Java suffixes such as '1d' that a double cast accepts.
_DECIMAL = "decimal(38,18)"


def finite_decimal(c: Column) -> Column:
    """The number a text states, as a double; NULL when it is not a finite decimal number."""
    return c.try_cast(_DECIMAL).cast("double")


def is_integer_text(c: Column) -> Column:
    """True when the text is an optionally signed integer."""
    return c.rlike(r"^[+-]?[0-9]+$")


def no_number(c: Column) -> Column:
    """True for a non-null text that is not a finite decimal number."""
    return c.isNotNull() & finite_decimal(c).isNull()


def _integer(c: Column) -> Column:
    return F.when(is_integer_text(c), c.try_cast("int"))


def no_integer(c: Column) -> Column:
    """True for a non-null text that is not an integer."""
    return c.isNotNull() & _integer(c).isNull()


def strict_double(c: Column, what: str) -> Column:
    """Cast text to double; fail the query when a non-null text is not a finite decimal number."""
    return F.when(no_number(c), F.raise_error(F.concat(F.lit(f"invalid {what}: "), c))).otherwise(finite_decimal(c))


def strict_int(c: Column, what: str) -> Column:
    """Cast integer text to int; fail the query when a non-null text is not an integer."""
    return F.when(no_integer(c), F.raise_error(F.concat(F.lit(f"invalid {what}: "), c))).otherwise(_integer(c))
