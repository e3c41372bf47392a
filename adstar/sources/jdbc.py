"""The operational database through JDBC: parallel id-range reads, batched appends.

Reads split the table into ``partitions`` id ranges between the table's smallest
and largest id, each read by its own task. Spark's JDBC reader gives the first
range every id below its upper bound (and NULL ids) and the last range every id
above its lower bound, so no row is lost wherever the bounds fall. Times are read
as naive TIMESTAMP_NTZ values (``preferTimestampNTZ``), so no zone shift applies.
An optional lower time bound is sent to the database as a pushed-down predicate.

Writes append through the JDBC writer, which inserts in batches of
``batch_size`` rows per statement with one connection per task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adstar.functions.columns import ntz_literal


def _reader(spark: SparkSession, url: str, properties: dict[str, str] | None):
    reader = spark.read.format("jdbc").option("url", url).option("preferTimestampNTZ", "true")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def id_bounds(spark: SparkSession, url: str, table: str,
              properties: dict[str, str] | None = None) -> tuple[int | None, int | None]:
    """Smallest and largest id of ``table``, computed by the database."""
    query = f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) bounds"
    row = _reader(spark, url, properties).option("dbtable", query).load().first()
    return row[0], row[1]


def range_end(largest: int) -> int:
    """Upper bound of the id ranges: behind the largest id, but still a 64-bit number."""
    return min(largest + 1, 2 ** 63 - 1)


def read_table(spark: SparkSession, url: str, table: str, schema: StructType, partitions: int = 8,
               created_after: datetime | None = None,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel id ranges, cast to ``schema``."""
    lo, hi = id_bounds(spark, url, table, properties)
    reader = _reader(spark, url, properties).option("dbtable", table)
    if lo is not None and hi is not None and hi > lo:
        reader = (reader.option("partitionColumn", "id")
                  .option("lowerBound", str(lo)).option("upperBound", str(range_end(hi)))
                  .option("numPartitions", str(partitions)))
    rows = reader.load()
    if created_after is not None:
        rows = rows.where(F.col("created_at") > ntz_literal(created_after))
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_table(df: DataFrame, url: str, table: str, batch_size: int = 50,
                 properties: dict[str, str] | None = None) -> None:
    """Append ``df`` to ``table`` by name, ``batch_size`` rows per insert statement."""
    writer = (df.write.format("jdbc").mode("append")
              .option("url", url).option("dbtable", table).option("batchsize", str(batch_size)))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
