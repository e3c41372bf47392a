"""Surrogate keys for rows that arrive without one.

The source database hands out serial ids and fills ``created_at`` with the current
time. Here new rows are ranked in a given order and numbered after the current
maximum id, without a global window (which would run on one task): the rows are
range-partitioned and sorted on the order, each row's position inside its
partition comes from ``monotonically_increasing_id``, and each partition's offset
is the running total of the partition sizes, a table with one row per partition.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstar.functions.columns import ntz_literal
from adstar.session import stage


def positions(rows: DataFrame, order_by: list[str | Column]) -> DataFrame:
    """``rows`` with a dense 1-based ``position`` in ``order_by`` order.

    The sorted rows, with their partition and row numbers, are staged before
    positions are read from them, so the layout cannot change between counting
    and numbering.
    """
    ordered = (rows.repartitionByRange(*order_by)
               .sortWithinPartitions(*order_by)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_row", F.monotonically_increasing_id()))
    ordered = stage(ordered, "positions")
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: the partition count bounds this window and broadcast.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    in_part = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn("position", F.col("_offset") + in_part + 1)
            .drop("_part", "_row", "_offset"))


def assign_keys(new_rows: DataFrame, current_max_id: int | None, order_by: list[str | Column],
                now: datetime, id_column: str = "id") -> DataFrame:
    """Give ``new_rows`` ids ``current_max_id + 1, + 2, ...`` in ``order_by`` order.

    A NULL ``created_at`` takes ``now``, the run's fixed current time.
    """
    base = int(current_max_id or 0)
    numbered = positions(new_rows, order_by)
    return (numbered
            .withColumn(id_column, (F.lit(base) + F.col("position")).cast("bigint"))
            .withColumn("created_at", F.coalesce(F.col("created_at"), ntz_literal(now)))
            .drop("position"))


def max_id(table: DataFrame, id_column: str = "id") -> int | None:
    """Current maximum id of a table (one scalar)."""
    return table.agg(F.max(id_column)).first()[0]
