"""The calendar (time dimension): one row per step of an inclusive range."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.functions.columns import ntz_literal, weekday

# Range the warehouse calendar covers, both ends included.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2027, 1, 1)


def time_dimension(spark: SparkSession, start: date | datetime = CALENDAR_START,
                   end: date | datetime = CALENDAR_END, step: timedelta = timedelta(days=1)) -> DataFrame:
    """One row per ``step`` from ``start`` to ``end`` inclusive: time, year, month, day, weekday.

    Built from ``spark.range`` so the rows are generated in parallel, for daily
    calendars as well as fine (hourly, minutely) ones. Weekday counts Monday as 0.
    """
    if step <= timedelta(0):
        raise ValueError("step must be positive")
    first = start if isinstance(start, datetime) else datetime.combine(start, time())
    last = end if isinstance(end, datetime) else datetime.combine(end, time())
    step_us = step // timedelta(microseconds=1)
    n = (last - first) // timedelta(microseconds=1) // step_us + 1
    offset = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                (F.col("id") * step_us / 1_000_000).cast("decimal(18,6)"))
    moments = spark.range(0, n).select((ntz_literal(first) + offset).alias("t"))
    return moments.select(
        F.col("t").alias("timestamp"),
        F.year("t").cast("int").alias("year"),
        F.month("t").cast("int").alias("month"),
        F.dayofmonth("t").cast("int").alias("day"),
        weekday(F.to_date("t")).alias("weekday"),
    )
