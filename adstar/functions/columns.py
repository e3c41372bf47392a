"""Column expressions shared by the loads and reports.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. Times are naive wall-clock values (TIMESTAMP_NTZ); the session runs in
UTC so that truncation never shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts: str | Column) -> Column:
    """Calendar date of a wall-clock time; 00:00:00 belongs to the new day."""
    return F.to_date(col(ts))


def to_second(ts: str | Column) -> Column:
    """A wall-clock time truncated to the whole second, kept naive.

    Rebuilt from its wall-clock fields, so no time zone (and no daylight-saving
    gap) is involved whatever the session's zone.
    """
    t = col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t),
                                F.hour(t), F.minute(t), F.second(t))


def plus_seconds(ts: str | Column, seconds: int | Column) -> Column:
    """A naive time moved ``seconds`` later."""
    secs = F.lit(seconds) if isinstance(seconds, int) else seconds
    return col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs.cast("decimal(18,6)"))


def midnight_after(day: str | Column) -> Column:
    """00:00:00 of the day after ``day``, as a naive time."""
    return F.date_add(col(day), 1).cast("timestamp_ntz")


def month_key(day: str | Column) -> Column:
    """Month partition key ``year * 100 + month``, e.g. 202612."""
    d = col(day)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def weekday(day: str | Column) -> Column:
    """Day of the week, Monday = 0 to Sunday = 6."""
    return F.weekday(col(day)).cast("int")


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator * 100`` as a double; NULL when the denominator is 0.

    The division comes first and is done on doubles, so the value is the same as
    the plain SQL expression in any engine. The percentage is not capped.
    """
    num = col(numerator).cast("double")
    den = col(denominator).cast("double")
    return F.when(den != 0, num / den * 100)


def percent_or_zero(numerator: str | Column, denominator: str | Column) -> Column:
    """As :func:`percent`, but 0.0 when the denominator is 0."""
    return F.coalesce(percent(numerator, denominator), F.lit(0.0))


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(0).cast("bigint"))


def period_start(day: str | Column, grain: str) -> Column:
    """First day of the ``grain`` period (day, week, month, year) holding ``day``.

    Weeks run Monday to Sunday.
    """
    d = col(day)
    if grain == "day":
        return d
    if grain == "week":
        return F.date_sub(d, F.weekday(d))
    if grain in ("month", "year"):
        return F.trunc(d, grain)
    raise ValueError(f"unknown period grain {grain!r}; use day, week, month or year")


def ntz_literal(value) -> Column:
    """A naive time (or date) literal typed TIMESTAMP_NTZ, independent of any time zone.

    Built from the ISO text so neither the Python process's nor the session's zone
    is applied; comparisons with it are pushed to the Parquet scan.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()
    return F.lit(text).cast("timestamp_ntz")
