"""Fixed-width dimension files: cut each line at character offsets.

A layout is a sequence of ``(field, start)`` pairs with 0-based starts. A field
ends where the next one starts and the last ends at character 255. Fields lose
leading and trailing spaces and tabs; an empty field is NULL. The cut is one
``select`` of ``substring`` expressions, so it runs inside generated code on
every partition of the file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.text import cut_field
from stratus.schemas import COUNTRY_LAYOUT, INVENTORY_LAYOUT, LINE_END, STATION_LAYOUT


def parse_fixed_width(
    lines: DataFrame,
    layout: Sequence[tuple[str, int]],
    line_col: str = "line",
    keep: Sequence[str] = ("file_modified",),
) -> DataFrame:
    """Cut ``line_col`` into the layout's fields; ``keep`` columns are carried first."""
    bounds = [start for _, start in layout[1:]] + [LINE_END]
    line = F.col(line_col)
    fields = [cut_field(line, start, end).alias(name) for (name, start), end in zip(layout, bounds)]
    carried = [c for c in keep if c in lines.columns]
    return lines.select(*carried, *fields)


def parse_station_lines(lines: DataFrame) -> DataFrame:
    """Station file: id, latitude, longitude, elevation, state, name, gsn_flag, hcn_crn_flag, wmo_id."""
    return parse_fixed_width(lines, STATION_LAYOUT)


def parse_inventory_lines(lines: DataFrame) -> DataFrame:
    """Inventory file: id, latitude, longitude, element, from_year, until_year."""
    return parse_fixed_width(lines, INVENTORY_LAYOUT)


def parse_country_lines(lines: DataFrame) -> DataFrame:
    """Country file: a two-letter code and a name."""
    return parse_fixed_width(lines, COUNTRY_LAYOUT)


def read_fixed_width(spark: SparkSession, paths: str | Sequence[str], layout: Sequence[tuple[str, int]]) -> DataFrame:
    """Read plain or gzip text files and cut every line; the file's modification time
    is carried as ``file_modified``."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.text(paths).select(
        F.col("value").alias("line"), F.col("_metadata.file_modification_time").alias("file_modified")
    )
    return parse_fixed_width(lines, layout)
