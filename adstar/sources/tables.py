"""Warehouse tables on Parquet: creation, ordered writes, partitioned rollups.

Layouts:

* facts are partitioned by month (``yyyymm = year * 100 + month``), and within a month
  written in time order like the calendar: range-partitioned on the time and sorted
  within each file, so Parquet min/max statistics let time filters skip files and row groups;
* the campaign dimension is written in campaign id order;
* daily rollups are partitioned by month too, and each file is sorted by campaign and
  day, like the sorted parts of a merge tree. Appended files are merged once a month
  has many. A reader restricting to a month filters on ``yyyymm`` and reads only that
  partition.

Range partitioning spreads one busy hour over several files instead of sending it
to a single task, and so are the months of a rollup that replace stored ones. Counts
that are appended keep the partitioning of the aggregate that made them.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from adstar import schemas
from adstar.functions.columns import day_of, month_key
from adstar.operators.events import tasks_for


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def create_table(spark: SparkSession, path: str, schema: StructType,
                 partition_by: list[str] | None = None) -> bool:
    """Create an empty table at ``path`` unless one exists. Returns True if created."""
    if path_exists(spark, path):
        return False
    writer = empty_frame(spark, schema).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table with its declared schema; a missing table reads as empty."""
    if not path_exists(spark, path):
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(path)


def write_ordered(df: DataFrame, path: str, keys: list[str], mode: str = "append") -> None:
    """Write ``df`` range-partitioned and sorted on ``keys`` (facts, calendar, dimension)."""
    (df.repartitionByRange(*keys)
       .sortWithinPartitions(*keys)
       .write.mode(mode).parquet(path))


def write_fact(rows: DataFrame, path: str, mode: str = "append", in_ranges: bool = False) -> tuple[datetime | None, set[date]]:
    """Store fact rows by month and in time order; returns their latest time and their days.

    ``in_ranges``: the rows are range-partitioned by time already. An overwrite replaces the
    whole table.
    """
    seen = Observation()
    rows = (rows if in_ranges else rows.repartitionByRange("timestamp")).withColumn("yyyymm", month_key(day_of("timestamp")))
    (rows.observe(seen, F.max("timestamp").alias("latest"), F.collect_set(day_of("timestamp")).alias("days"))
     .sortWithinPartitions("yyyymm", "timestamp")
     .write.mode(mode).partitionBy("yyyymm").option("partitionOverwriteMode", "static").parquet(path))
    return seen.get.get("latest"), set(seen.get.get("days") or [])


def write_rollup(rollup: DataFrame, path: str, mode: str = "append", all_months: bool = False) -> set[date]:
    """Store a daily rollup by month, each file sorted by campaign and day; returns the days written.

    ``mode="overwrite"`` replaces only the months present in ``rollup`` (dynamic
    partition overwrite), and other months stay untouched; with ``all_months`` it replaces
    the whole table. A month written so has its campaigns and days in order across its files.
    """
    order = ["yyyymm", "campaign_id", "created_at"]
    seen = Observation()
    rows = rollup.withColumn("yyyymm", month_key("created_at"))
    if mode == "overwrite":
        rows = rows.repartitionByRange(*order)
    writer = (rows.observe(seen, F.collect_set("created_at").alias("days"))
              .sortWithinPartitions(*order).write.mode(mode).partitionBy("yyyymm"))
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "static" if all_months else "dynamic")
    writer.parquet(path)
    return set(seen.get.get("days") or [])


def month_path(path: str, month: int) -> str:
    return f"{path}/yyyymm={month}"


def files_in(spark: SparkSession, path: str) -> int:
    """Number of data files directly under ``path``."""
    if not path_exists(spark, path):
        return 0
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sum(str(s.getPath().getName()).endswith(".parquet") for s in fs.listStatus(hadoop_path))


def stored_months(spark: SparkSession, path: str) -> list[int]:
    """The ``yyyymm`` partitions present under a rollup path (driver-side listing)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    months = []
    for status in fs.listStatus(hadoop_path):
        name = str(status.getPath().getName())
        if status.isDirectory() and name.startswith("yyyymm="):
            months.append(int(name.split("=", 1)[1]))
    return sorted(months)


def read_by_month(spark: SparkSession, path: str, schema: StructType,
                  months: list[int] | None = None) -> DataFrame:
    """Read a fact or rollup, which are partitioned by month, without the partition column.

    ``months`` restricts the read to those ``yyyymm`` partitions (partition pruning).
    """
    stored = read_table(spark, path, schemas.with_month_key(schema))
    if months is not None:
        stored = stored.where(F.col("yyyymm").isin(months))
    return stored.select(*schema.fieldNames())


def keep_by_day(events: DataFrame, path: str) -> DataFrame:
    """Store an event log in one folder per ``day`` and read it back, with that column.

    Parquet statistics of naive times skip nothing, so a load with a cutoff reads any other log
    from its start. Every event is kept, also those without a time.
    """
    (events.repartitionByRange(tasks_for(events), "created_at", "id").withColumn("day", day_of("created_at"))
     .write.partitionBy("day").parquet(path))
    return read_table(events.sparkSession, path, StructType([*events.schema.fields, StructField("day", DateType())]))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Plain Parquet write for job outputs that need no particular order."""
    df.write.mode(mode).parquet(path)
