"""Event-log building blocks: one row per event, validity, daily counts.

The impression and click logs are insert-only ``(id, campaign_id, created_at)``
rows. A redelivered event repeats its whole row under the same id, so "one row
per id" and "distinct rows" are the same thing. An event is *valid* for the
warehouse when it has a campaign and a time and its campaign is known.

Before distinct ids are counted per group, the events are dealt out by id in parts of
about ``TASK_EVENTS`` (:func:`spread`): a campaign holding a third of all events is still
spread over every task, no task holds more ids the larger the log is, and a second
shuffle carries one row per group and task.
Validity against the campaign table is applied to those aggregated rows, not to
the raw events, so the join sees one row per campaign and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstar.functions.columns import day_of


# Largest campaign-side table, in rows, that joins with raw events broadcast after
# counting it. Campaign sides carry at most six narrow columns (about 60 bytes a
# row), so the broadcast stays under roughly 120 MB.
BROADCAST_CAMPAIGN_ROWS = 2_000_000

# Events per task where copies of an event are told apart. Such a task holds all its ids,
# in roughly 100 to 400 bytes each.
TASK_EVENTS = 1_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_CAMPAIGN_ROWS) -> tuple[DataFrame, bool]:
    """``small`` marked for broadcast if it has at most ``max_rows`` rows.

    Returns ``(frame, broadcast)``. Above the bound the frame is returned as is:
    the planner then shuffles both sides, and adaptive execution splits the
    partitions of hot campaigns.
    """
    if small.count() <= max_rows:
        return F.broadcast(small), True
    return small, False


def tasks_for(events: DataFrame) -> int:
    """Number of tasks that take at most about ``TASK_EVENTS`` of the events each.

    Fewer events are shared among the cores, unless they are too few to be worth it.
    """
    number = events.count()
    cores = events.sparkSession.sparkContext.defaultParallelism
    return max(1, min(cores, number // 10_000), -(-number // TASK_EVENTS))


def spread(events: DataFrame, tasks: int | None = None) -> DataFrame:
    """The events dealt out by id to ``tasks`` (by default as many as they need), copies together.

    Without a number, shuffle partitions are merged up to a size in compressed bytes.
    Events compress so well that a task could get many millions of them.
    """
    return events.repartition(tasks or tasks_for(events), "id")


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id (redelivered copies removed)."""
    return spread(events).dropDuplicates(["id"])


def timed(events: DataFrame) -> DataFrame:
    """Events that carry both a campaign and a time."""
    return events.where(F.col("campaign_id").isNotNull() & F.col("created_at").isNotNull())


def campaign_keys(*campaign_tables: DataFrame) -> DataFrame:
    """Distinct campaign ids (as ``campaign_id``) found in one or more campaign tables."""
    keys = None
    for table in campaign_tables:
        ids = table.select(F.col("id").alias("campaign_id")).where(F.col("campaign_id").isNotNull())
        keys = ids if keys is None else keys.unionByName(ids)
    return keys.distinct()


def known(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``campaign_id`` is a known campaign.

    ``keys`` holds distinct ids, so an inner join keeps each row at most once. It is
    an inner join rather than a semi join on purpose: the optimizer pushes a semi
    join below an aggregate, which would join every raw event (and shuffle them
    on the campaign, hot keys included, once the campaign table is too large to
    broadcast); an inner join stays where it is written, on aggregated rows.
    """
    return df.join(keys, "campaign_id", "inner")


def valid_events(events: DataFrame, keys: DataFrame) -> DataFrame:
    """Distinct valid events: campaign and time present, campaign known.

    The campaign check applies to every event here, so the key table is
    broadcast when its row count allows.
    """
    small_keys, _ = bounded_broadcast(keys)
    return known(timed(distinct_events(events)), small_keys).select(*events.columns)


def daily_counts(events: DataFrame, keys: DataFrame, count_column: str) -> DataFrame:
    """Distinct valid events per campaign and calendar day.

    Returns ``campaign_id, created_at (date), <count_column>``; days without events
    have no row.
    """
    days = timed(events).select("campaign_id", day_of("created_at").alias("created_at"), "id")
    counts = (spread(days, tasks_for(events))
              .groupBy("campaign_id", "created_at")
              .agg(F.count_distinct("id").alias(count_column)))
    return known(counts, keys)


def campaign_counts(events: DataFrame, count_column: str, require_time: bool = True) -> DataFrame:
    """Distinct events per campaign id (any campaign id, known or not).

    With ``require_time=False`` events without a time count too.
    """
    rows = timed(events) if require_time else events.where(F.col("campaign_id").isNotNull())
    return (spread(rows.select("campaign_id", "id"), tasks_for(events))
            .groupBy("campaign_id").agg(F.count_distinct("id").alias(count_column)))


def active_campaigns(events: DataFrame) -> DataFrame:
    """Campaign ids that have at least one event with a time."""
    return timed(events).select("campaign_id").distinct()
