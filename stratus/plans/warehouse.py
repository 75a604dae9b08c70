"""A warehouse folder of Parquet tables with keyed, idempotent writes.

Tables:

* ``facts``      daily facts, partitioned by calendar year, appended first-wins
* ``stations``   station dimension of both sources, appended first-wins
* ``countries``  country dimension, appended first-wins
* ``inventory``  years per station and measure, replaced as a whole on each upsert
  (versions under ``inventory/v=<n>``, committed in ``inventory.versions``)
* ``manifest``   file versions taken by loads
* ``rejected_versions`` versions of dimension files that failed their gate, with the reason
* ``air_load_log`` outcome of every air delivery day of every load
* ``quarantine``  air readings no load has used, with the reasons; the latest run that
  wrote a delivery day (in ``quarantine_days``) replaces what earlier ones kept of it
* ``failed_days`` air delivery days rejected by the load gate and not repaired since
* ``reports/<name>`` materialised reports

Plain Parquet has no transactions, so writes follow two rules: an append only
ever adds rows for keys not stored yet (a retried or repeated load adds
nothing), and a replaced table is written to a new version folder that readers
pick up only once the version is committed to the table's version log. A path that a plan reads is
never overwritten by the same plan.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Collection, Iterable
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from stratus.schemas import (
    COUNTRY_SCHEMA,
    FACT_COLUMNS,
    FACT_SCHEMA,
    FLAT_AIR_COLUMNS,
    INVENTORY_SCHEMA,
    STATION_SCHEMA,
)

MANIFEST_SCHEMA = StructType(
    [
        StructField("kind", StringType(), True),
        StructField("path", StringType(), True),
        StructField("modified_at", TimestampType(), True),
        StructField("run_day", DateType(), True),
    ]
)
FAILED_DAYS_SCHEMA = StructType(
    [
        StructField("delivery_day", StringType(), True),
        StructField("rule", StringType(), True),
        StructField("n", LongType(), True),
    ]
)
REJECTED_VERSIONS_SCHEMA = "path string, modified_at timestamp, reason string"
VERSION_LOG_SCHEMA = StructType([StructField("version", IntegerType(), False)])
STORED_FACT_SCHEMA = StructType(
    FACT_SCHEMA.fields
    + [
        StructField("delivery_day", StringType(), True),
        StructField("run_id", StringType(), True),
        StructField("year", IntegerType(), True),
    ]
)
AIR_LOAD_LOG_SCHEMA = (
    "run_id string, delivery_day string, readings long, failed_check string, observed long, "
    "new_stations long, new_facts long"
)
QUARANTINE_DAYS_SCHEMA = "delivery_day string, run_id string"
QUARANTINE_SCHEMA = (
    ", ".join(f"{c} string" for c in FLAT_AIR_COLUMNS) + ", reasons array<string>, run_id string, delivery_year string"
)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without one gets a fresh temporary folder, since a
    machine-local folder is invisible to the executors of a real cluster.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="stratus-")
        spark.sparkContext.setCheckpointDir(d)
        return d
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder."""
    return f"{shared_dir(spark)}/stratus/{label}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    """Tables of one warehouse under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> Warehouse:
        """An empty warehouse in a new folder under the shared folder."""
        return cls(spark, fresh_dir(spark, label))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ------------------------------------------------------------ generic tables

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """A stored table, or an empty one with ``schema`` if nothing was written yet."""
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                return self.spark.createDataFrame([], schema)
            raise

    def exists(self, path: str) -> bool:
        """Whether Parquet files were written under a path."""
        try:
            self.spark.read.parquet(path)
            return True
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
                return False
            raise

    def append(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        w = df.write.mode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))

    def _latest_version(self, name: str) -> int | None:
        log = self.read(f"{name}.versions", VERSION_LOG_SCHEMA)
        return log.agg(F.max("version")).collect()[0][0]

    def has_version(self, name: str) -> bool:
        """Whether a replaced table was ever written completely."""
        return self._latest_version(name) is not None

    def read_versioned(self, name: str, schema: StructType) -> DataFrame:
        """The latest committed version of a replaced table (empty if none)."""
        latest = self._latest_version(name)
        if latest is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(f"{name}/v={latest}"))

    def replace(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as the next version of ``name``, then commit it.

        The version's files are written first; only then is its number
        appended to the table's version log, which is what readers follow. A
        failed write therefore leaves the table as it was, and a plan may read
        the version it replaces.
        """
        latest = self._latest_version(name)
        nxt = (latest or 0) + 1
        df.write.mode("overwrite").parquet(self.path(f"{name}/v={nxt}"))
        self.append(f"{name}.versions", self.spark.createDataFrame([(nxt,)], VERSION_LOG_SCHEMA))

    # ------------------------------------------------------------ named tables

    def facts(self) -> DataFrame:
        """Stored daily facts with their ``year`` partition, the ``run_id`` of the load that
        added them and, for air facts, the ``delivery_day`` they come from."""
        return self.read("facts", STORED_FACT_SCHEMA)

    def fact_rows(self) -> DataFrame:
        return self.facts().select(*FACT_COLUMNS)

    def append_facts(self, facts: DataFrame, run_id: str | Column) -> None:
        """Append facts, partitioned by the calendar year of ``date_``. A load of several
        runs gives each fact's ``run_id`` as a column.

        Rows are gathered by year first, and large years split again, so a
        year gets as many files as its size asks for. Files are clustered by
        source, station and day, so Parquet min/max statistics skip row groups
        for predicates on them.
        """
        delivery = F.col("delivery_day") if "delivery_day" in facts.columns else F.lit(None).cast("string")
        out = facts.select(
            *FACT_COLUMNS, delivery.alias("delivery_day"), F.lit(run_id).alias("run_id"), F.year("date_").alias("year")
        )
        out = out.hint("rebalance", "year").sortWithinPartitions("year", "source", "station_id", "date_")
        self.append("facts", out, partition_by=("year",))

    def kpi_names(self) -> DataFrame:
        from stratus.operators.kpi import KPI_SCHEMA

        return self.read("kpi_names", KPI_SCHEMA)

    def seed_kpi_names(self, source: str | None = None) -> None:
        """Add the measure lookup rows (of one source, or all) not stored yet."""
        from stratus.operators.kpi import seed_kpi_lookup

        self.add_kpi_names(seed_kpi_lookup(self.spark, source))

    def add_kpi_names(self, rows: DataFrame) -> None:
        """Add measure lookup rows whose name, unit and source are not stored yet."""
        from stratus.operators.kpi import KPI_KEY
        from stratus.operators.merge import new_rows

        missing = new_rows(rows, self.kpi_names(), KPI_KEY)
        if not missing.isEmpty():
            self.append("kpi_names", missing)

    def kpi_lookup(self, source: str) -> DataFrame:
        """The stored measure lookup of one source, which holds the built-in rows and any
        that were added to ``kpi_names``: a new row there adds a measure to all loads."""
        self.seed_kpi_names(source)
        return self.kpi_names().where(F.col("source") == source)

    def stations(self) -> DataFrame:
        return self.read("stations", STATION_SCHEMA)

    def countries(self) -> DataFrame:
        return self.read("countries", COUNTRY_SCHEMA)

    def inventory(self) -> DataFrame:
        return self.read_versioned("inventory", INVENTORY_SCHEMA)

    def manifest(self) -> DataFrame:
        return self.read("manifest", MANIFEST_SCHEMA)

    def rejected_versions(self) -> DataFrame:
        return self.read("rejected_versions", REJECTED_VERSIONS_SCHEMA)

    def failed_days(self) -> DataFrame:
        return self.read_versioned("failed_days", FAILED_DAYS_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Whole air readings that no load has used, with their ``reasons``."""
        latest = self.read("quarantine_days", QUARANTINE_DAYS_SCHEMA).groupBy("delivery_day").agg(F.max("run_id").alias("run_id"))
        held = self.read("quarantine", QUARANTINE_SCHEMA)
        # One row for each delivery day: bounded by the calendar.
        return held.join(F.broadcast(latest), ["delivery_day", "run_id"], "left_semi").select(*FLAT_AIR_COLUMNS, "reasons")

    def replace_quarantine(self, readings: DataFrame, days: Collection[str], run_id: str) -> None:
        """Make ``readings`` all that is in quarantine of some delivery days.

        The readings count only once their days are listed, so a write that
        breaks off leaves the quarantine as it was."""
        year = F.substring("delivery_day", 1, 4).alias("delivery_year")
        out = readings.select(*FLAT_AIR_COLUMNS, "reasons", F.lit(run_id).alias("run_id"), year)
        # Whole readings are wide, so they are written where they were read, without a shuffle.
        self.append("quarantine", out, partition_by=("delivery_year",))
        self.append("quarantine_days", self.spark.createDataFrame([(d, run_id) for d in sorted(days)], QUARANTINE_DAYS_SCHEMA))


def stored_within(facts: DataFrame, spans: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Stored facts inside the union of the given day spans: a partition filter on
    the years and a row filter on the days. No span means no stored fact can
    collide, so nothing is read."""
    if not spans:
        return facts.where(F.lit(False))
    joined: list[list[dt.date]] = []
    for first, last in sorted(spans):
        if joined and first <= joined[-1][1] + dt.timedelta(days=1):
            joined[-1][1] = max(joined[-1][1], last)
        else:
            joined.append([first, last])
    years = sorted({y for first, last in joined for y in range(first.year, last.year + 1)})
    days = reduce(or_, [F.col("date_").between(F.lit(first), F.lit(last)) for first, last in joined])
    return facts.where(F.col("year").isin(years) & days)


def month_spans(months: Iterable[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """First and last day of each month, given by its first day."""
    return [(m, (m + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)) for m in set(months)]


def new_run_id() -> str:
    """Sortable id of one load run."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:6]

