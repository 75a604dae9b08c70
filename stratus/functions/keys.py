"""Derived keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text hashed in place of a missing city, so that readings without a city still
# get a stable station id.
MISSING_CITY_TEXT = "None"


def air_station_key(location: Column, city: Column, country: Column) -> Column:
    """Air-quality station id: lower-case hex MD5 of ``location || city || country``
    over UTF-8 bytes, followed by the country code.

    The three parts are joined with no separator and nothing is trimmed or
    case-folded. A NULL city is hashed as ``'None'``; a NULL location or country
    gives a NULL id (``concat`` propagates NULLs, unlike ``concat_ws``).
    """
    joined = F.concat(location, F.coalesce(city, F.lit(MISSING_CITY_TEXT)), country)
    return F.concat(F.md5(joined), country)
