"""Delimited text: strict readers and a fully quoting writer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from stratus.schemas import WEATHER_CSV_COLUMNS
from stratus.sources.parallelism import spread

# Text form of timestamps in delimited files: microseconds and an explicit
# offset, so that the instant survives a round trip in any session time zone.
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str],
    sep: str = ",",
    quote: str = '"',
    header: bool = False,
    path_glob: str | None = None,
) -> DataFrame:
    """Read plain or gzip delimited files into text columns by position.

    An unquoted empty field is NULL, a doubled quote inside a quoted field is a
    quote, and a line with the wrong number of fields fails the read. The
    first line is data unless ``header`` is set. The source file path is kept
    as ``_file``.
    """
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    reader = (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("quote", quote)
        .option("escape", quote)
        .option("header", header)
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", False)
        # Else a query of few columns, or a count, would not notice a wrong number of fields.
        .option("columnPruning", False)
    )
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = reader.csv(paths)
    return df.select(*columns, F.col("_metadata.file_path").alias("_file"))


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = False, quote_all: bool = False, mode: str = "errorifexists") -> None:
    """Write delimited text. ``quote_all`` quotes every non-null field (see
    :func:`write_quoted_delimited`); otherwise only fields that need it are
    quoted, with inner quotes doubled. White space is never trimmed and NULL is
    an empty field."""
    if quote_all:
        write_quoted_delimited(df, path, sep=sep, mode=mode)
        return
    (
        df.write.mode(mode)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("header", header)
        .option("nullValue", "")
        .option("timestampFormat", TIMESTAMP_TEXT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_weather_year_range(spark: SparkSession, root: str, since, run_date, prefix: str = "wx/by_year") -> DataFrame:
    """Backfill read: only the year files from the year of ``since`` to the year of
    ``run_date`` are opened, and every file is cut at ``since``."""
    from stratus.sources.selection import backfill_year_files, dated_since

    paths = [f"{root.rstrip('/')}/{p}" for p in backfill_year_files(since, run_date, prefix)]
    return dated_since(read_weather_year_files(spark, paths, prefix), since)


def read_weather_year_files(spark: SparkSession, paths: str | Sequence[str], prefix: str = "wx/by_year") -> DataFrame:
    """Headerless comma-separated weather year files into the eight positional text
    columns, plus ``src_file``: the object path from ``prefix`` on.

    gzip files cannot be split, so each file is one read task. With fewer files
    than cores, that task only takes the lines apart; they are spread over the
    cluster before their fields are parsed, by the rules of :func:`read_delimited`.
    """
    text = spark.read.text([paths] if isinstance(paths, str) else list(paths))
    lines = text.select("value", F.col("_metadata.file_path").alias("_file"))
    schema = ", ".join(f"{c} string" for c in WEATHER_CSV_COLUMNS)
    fields = F.from_csv("value", schema, {"sep": ",", "escape": '"', "mode": "FAILFAST"})
    src = F.regexp_extract(F.col("_file"), "(" + prefix.strip("/") + "/[^/]+)$", 1)
    # Blank lines hold no row. Unlike a plain column, inline() parses every line even for a count.
    rows = spread(lines).where(F.col("value").rlike(r"[^\x00-\x20]"))
    return rows.select(F.inline(F.array(fields)), src.alias("src_file"))


def quoted_line(df: DataFrame, sep: str = "|") -> F.Column:
    """One delimited line per row: every non-null field enclosed in double quotes
    with inner quotes doubled, a NULL as an empty unquoted field."""
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        text = F.date_format(c, TIMESTAMP_TEXT) if isinstance(f.dataType, TimestampType) else c.cast("string")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        fields.append(F.coalesce(quoted, F.lit("")))
    return F.concat_ws(sep, *fields)


def write_quoted_delimited(df: DataFrame, path: str, sep: str = "|", mode: str = "errorifexists") -> None:
    """Write ``df`` as delimited text with a header line and every non-null field quoted.

    Each line is composed by :func:`quoted_line` and written as the single
    column of a CSV file whose own separator never occurs in the data, so
    the writer adds no quoting of its own; its header is the column-name
    line. White space is never trimmed.
    """
    header = sep.join(df.columns)
    (
        df.select(quoted_line(df, sep).alias(header))
        .write.mode(mode)
        .option("sep", "\u0001")
        .option("quote", "")
        .option("escapeQuotes", False)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# Stands in for a quoted empty field while reading, so that it is told apart
# from an unquoted empty field (NULL); mapped back to "" afterwards.
_EMPTY_MARK = "\u0000"


def read_quoted_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = "|") -> DataFrame:
    """Read back what :func:`write_quoted_delimited` wrote, with ``schema``: an
    unquoted empty field is NULL, a quoted empty field an empty string."""
    df = (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("emptyValue", _EMPTY_MARK)
        .option("timestampFormat", TIMESTAMP_TEXT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    cols = [
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType)
        else F.col(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)
