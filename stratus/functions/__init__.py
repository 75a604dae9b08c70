"""Column expressions shared by the sources and operators.

All are built from Spark built-ins, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from stratus.functions.dates import parse_compact_date, parse_iso_day, utc_date, utc_instant
from stratus.functions.keys import air_station_key
from stratus.functions.numbers import (
    finite_decimal,
    is_integer_text,
    strict_double,
    strict_int,
)
from stratus.functions.text import blank_to_null, cut_field, empty_to_null, strip_blanks

__all__ = [
    "air_station_key",
    "blank_to_null",
    "cut_field",
    "empty_to_null",
    "finite_decimal",
    "is_integer_text",
    "parse_compact_date",
    "parse_iso_day",
    "strict_double",
    "strict_int",
    "strip_blanks",
    "utc_date",
    "utc_instant",
]
