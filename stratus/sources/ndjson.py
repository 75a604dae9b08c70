"""Air-quality deliveries: gzip NDJSON files in one folder per delivery day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stratus.schemas import AIR_JSON_SCHEMA, AIR_RECORD_SCHEMA


def delivery_columns(path: Column, prefix: str) -> list[Column]:
    """``delivery_day`` (the day folder) and ``file_name`` (the object path from
    ``prefix`` on) of a delivered file's full path."""
    day_and_file = F.substring_index(path, "/", -2)
    name = F.concat(F.lit(prefix.strip("/") + "/"), day_and_file)
    return [
        F.substring_index(day_and_file, "/", 1).alias("delivery_day"),
        F.when(path.endswith(name), name).otherwise("").alias("file_name"),
    ]


def read_air_ndjson(spark: SparkSession, paths: str | Sequence[str], prefix: str = "airq") -> DataFrame:
    """Read NDJSON files with the fixed nested schema, every leaf as text.

    A missing field or object is NULL, unknown fields are ignored, and a
    malformed line fails the read. ``delivery_day`` and ``file_name`` come from
    each file's path.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = (
        spark.read.schema(AIR_JSON_SCHEMA)
        .option("mode", "FAILFAST")
        .option("primitivesAsString", True)
        .json(paths)
    )
    cols = delivery_columns(F.col("_metadata.file_path"), prefix)
    return df.select(*cols, *[F.col(f.name) for f in AIR_JSON_SCHEMA.fields]).select(*AIR_RECORD_SCHEMA.fieldNames())


def read_air_lines(spark: SparkSession, paths: str | Sequence[str], prefix: str = "airq") -> DataFrame:
    """Every non-empty line of NDJSON files with the columns of :func:`read_air_ndjson` and
    ``parsed``: whether the line is a JSON object. One that is not has NULL fields."""
    return parse_air_lines(spark.read.text([paths] if isinstance(paths, str) else list(paths)), prefix)


def parse_air_lines(text: DataFrame, prefix: str = "airq") -> DataFrame:
    """The lines of :func:`read_air_lines` from a batch or stream of text files."""
    schema = StructType([*AIR_JSON_SCHEMA.fields, StructField("_corrupt", StringType())])
    record = F.from_json("value", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    lines = text.where(F.length(F.trim("value")) > 0)
    lines = lines.select(*delivery_columns(F.col("_metadata.file_path"), prefix), record.alias("_record"))
    parsed = (F.col("_record").isNotNull() & F.col("_record._corrupt").isNull()).alias("parsed")
    fields = [F.col(f"_record.{f.name}").alias(f.name) for f in AIR_JSON_SCHEMA.fields]
    return lines.select("delivery_day", "file_name", *fields, parsed).select(*AIR_RECORD_SCHEMA.fieldNames(), "parsed")


def day_folders_glob(root: str, folders: Sequence[str]) -> str:
    """One glob for the given day folders of ``root``. Spark reads the files directly under a
    folder, and lists folders much faster than files that are named one by one."""
    return f"{root.rstrip('/')}/{{{','.join(folders)}}}"


def read_air_day_folders(
    spark: SparkSession, root: str, first_run_day, last_run_day, prefix: str = "airq"
) -> DataFrame:
    """Records of the day folders read by daily runs from ``first_run_day`` to
    ``last_run_day``: each run reads only the files directly under the previous
    day's folder, which is complete by then. All folders go through one scan."""
    from stratus.sources.selection import air_day_folders

    return read_air_ndjson(spark, day_folders_glob(root, air_day_folders(first_run_day, last_run_day, prefix)), prefix)
