"""Conform the weather feed: dimension files and daily facts.

Each function takes the parsed text rows and returns typed rows of a warehouse
table, one row per key, with the winner among repeated keys chosen by a fixed
order so that reruns and re-partitioning give the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.dates import parse_compact_date
from stratus.functions.numbers import is_integer_text, strict_double, strict_int
from stratus.operators.kpi import map_kpi_by_name
from stratus.operators.merge import fail_on_repeated_keys, pick_first
from stratus.schemas import FACT_KEY, INVENTORY_KEY

WEATHER_SOURCE = "noaa"
STATION_ID_LENGTH = 11


def latest_version(df: DataFrame, version_col: str = "file_modified") -> DataFrame:
    """Rows of the latest file version (largest ``version_col``).

    The one-row maximum is joined back by equality, so this is a broadcast
    join with a single row, not a cross join.
    """
    newest = df.agg(F.max(version_col).alias("_newest"))
    return df.join(F.broadcast(newest), F.col(version_col) == F.col("_newest"), "inner").drop("_newest")


def _fail(msg: str, value) -> F.Column:
    return F.raise_error(F.concat(F.lit(msg), F.coalesce(value.cast("string"), F.lit("NULL"))))


def conform_weather_facts(
    raw: DataFrame, kpi: DataFrame, first_by: tuple[str, ...] = (), keep_first_by: bool = False
) -> DataFrame:
    """Map raw weather rows to daily facts, one row per
    (station_id, date_, common_kpi_name, common_unit).

    Only measures of the noaa lookup are kept. The date is read as ``yyyyMMdd``
    and the integer text is scaled by the lookup factor in decimal arithmetic,
    so 203 tenths become exactly 20.3. Flags are ignored. An invalid date or
    value, or an id longer than 11 characters, fails the query. Among repeats of
    a key the smallest value wins, then the smallest observation time (NULLs
    last). ``first_by`` names raw columns that decide first (for example the
    arrival time of a streamed line); ``keep_first_by`` keeps the winner's
    values of those columns. No date cut is applied here.
    """
    mapped = map_kpi_by_name(raw, kpi)
    date = parse_compact_date(F.col("date_"))
    text = F.col("data_value")
    scaled = (text.cast("decimal(18,0)") * F.col("factor").cast("decimal(18,9)")).cast("double")
    typed = mapped.select(
        F.when(F.length("id") > STATION_ID_LENGTH, _fail("station id too long: ", F.col("id")))
        .otherwise(F.col("id"))
        .alias("station_id"),
        F.lit(WEATHER_SOURCE).alias("source"),
        F.coalesce(date, _fail("invalid weather date: ", F.col("date_"))).alias("date_"),
        "common_kpi_name",
        "common_unit",
        F.when(text.isNotNull() & ~is_integer_text(text), _fail("invalid weather value: ", text))
        .otherwise(scaled)
        .alias("data_value"),
        "observ_time",
        *first_by,
    )
    first = pick_first(typed, FACT_KEY, [*first_by, "data_value", "observ_time"])
    return first if keep_first_by or not first_by else first.drop(*first_by)


def conform_weather_stations(parsed: DataFrame, first_by: tuple[str, ...] = ()) -> DataFrame:
    """Typed station rows from parsed station lines, one row per station_id.

    Rows without an id drop. Coordinates and elevation are parsed strictly
    (text that is not a number fails the query); sentinels such as -999.9 and
    out-of-range coordinates are kept. The country is the id's first two
    characters. A repeated id keeps the smallest (latitude, longitude,
    elevation, name), NULLs last. ``first_by`` names parsed columns that decide
    first, such as the modification time when there are several file versions.
    """
    typed = parsed.where(F.col("id").isNotNull()).select(
        F.col("id").alias("station_id"),
        F.lit(WEATHER_SOURCE).alias("source"),
        strict_double(F.col("latitude"), "latitude").alias("latitude"),
        strict_double(F.col("longitude"), "longitude").alias("longitude"),
        strict_double(F.col("elevation"), "elevation").alias("elevation"),
        F.substring("id", 1, 2).alias("country_id"),
        "name",
        *first_by,
    )
    order = [*first_by, "latitude", "longitude", "elevation", "name"]
    return pick_first(typed, ["station_id"], order).drop(*first_by)


def conform_countries(parsed: DataFrame, first_by: tuple[str, ...] = ()) -> DataFrame:
    """Country rows from parsed country lines: codes kept as delivered, tagged with
    the source; a repeated code keeps the smallest name, after ``first_by``."""
    typed = parsed.select("country_id", "country", F.lit(WEATHER_SOURCE).alias("source"), *first_by)
    return pick_first(typed, ["country_id"], [*first_by, "country"]).drop(*first_by)


def conform_inventory(
    parsed: DataFrame, kpi: DataFrame, id_prefix: str = "", version: tuple[str, ...] = ()
) -> DataFrame:
    """Years covered per station and mapped measure, from parsed inventory lines.

    Elements outside the noaa lookup drop. Years are parsed strictly; a key
    occurring twice fails the query. ``id_prefix`` can reproduce a prefixed
    id scheme; by default ids link to the station table unchanged. ``version``
    names parsed columns that tell file versions apart; they are kept, and a key
    may then occur once in each version.
    """
    mapped = map_kpi_by_name(parsed, kpi)
    station_id = F.concat(F.lit(id_prefix), F.col("id")) if id_prefix else F.col("id")
    typed = mapped.select(
        station_id.alias("station_id"),
        F.lit(WEATHER_SOURCE).alias("source"),
        "common_kpi_name",
        "common_unit",
        strict_int(F.col("from_year"), "from_year").alias("from_year"),
        strict_int(F.col("until_year"), "until_year").alias("until_year"),
        *version,
    )
    return fail_on_repeated_keys(typed, [*version, *INVENTORY_KEY], "inventory version")


def weather_key_conflicts(raw: DataFrame, kpi: DataFrame) -> DataFrame:
    """Raw keys (id, date_, element) of mapped measures delivered with more than one
    distinct value text: repeats, distinct texts, and the value range as integers
    (text that is not an integer is left out of the range rather than failing the report)."""
    mapped = map_kpi_by_name(raw, kpi)
    return (
        mapped.groupBy("id", "date_", "element")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("data_value").alias("n_values"),
            F.min(F.col("data_value").try_cast("bigint")).alias("min_value"),
            F.max(F.col("data_value").try_cast("bigint")).alias("max_value"),
        )
        .where(F.col("n_values") > 1)
    )
