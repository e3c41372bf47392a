"""Fact rows: each valid event enriched with its campaign's attributes.

The campaign side is projected to the few columns a fact needs before the join.
It is broadcast only after its rows are counted and found under
``BROADCAST_CAMPAIGN_ROWS``; the campaign table grows with the data, so above
that bound both sides are shuffled instead and the adaptive planner splits the
partitions of hot campaigns (skew join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstar import schemas
from adstar.functions.columns import to_second
from adstar.operators.events import BROADCAST_CAMPAIGN_ROWS, bounded_broadcast, distinct_events, tasks_for, timed

FACT_COLUMNS = {
    "impressions": schemas.FACT_IMPRESSIONS.fieldNames(),
    "clicks": schemas.FACT_CLICKS.fieldNames(),
}


def campaign_attributes(campaigns: DataFrame) -> DataFrame:
    return campaigns.select(
        F.col("id").alias("campaign_id"), "advertiser_id",
        F.col("bid").cast(schemas.MONEY).alias("bid"),
        F.col("budget").cast(schemas.MONEY).alias("budget"))


def enriched_events(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct valid events joined to their campaign (inner join drops unknown ones).

    Returns ``id, campaign_id, created_at, advertiser_id, bid, budget``.
    """
    attributes, _ = bounded_broadcast(campaign_attributes(campaigns))
    return timed(distinct_events(events)).join(attributes, "campaign_id", "inner")


def fact_rows(events: DataFrame, campaigns: DataFrame, kind: str, keep_source_id: bool = False) -> DataFrame:
    """Fact rows of ``kind`` (``impressions`` or ``clicks``) with time to the second.

    One row per distinct valid event. The event id is dropped unless
    ``keep_source_id``; equal fact rows are then legitimate and never merged.
    """
    enriched = enriched_events(events, campaigns).withColumn("timestamp", to_second("created_at"))
    columns = FACT_COLUMNS[kind]
    if keep_source_id:
        return enriched.select(F.col("id").alias("source_id"), *columns)
    return enriched.select(*columns)


def with_flight(impressions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct impressions of known campaigns with advertiser, money and flight dates.

    The flight is not enforced: impressions outside it, or of campaigns with no or
    reversed flights, are kept. Impressions without a time are kept too.
    """
    flights, _ = bounded_broadcast(campaigns.select(
        F.col("id").alias("campaign_id"), "advertiser_id", "bid", "budget", "start_date", "end_date"))
    return (distinct_events(impressions)
            .where(F.col("campaign_id").isNotNull())
            .join(flights, "campaign_id", "inner")
            .select("id", "campaign_id", "advertiser_id", "created_at",
                    "bid", "budget", "start_date", "end_date"))


def time_ordered_fact_rows(events: DataFrame, campaigns: DataFrame, kind: str,
                           keep_source_id: bool = False,
                           max_broadcast_rows: int = BROADCAST_CAMPAIGN_ROWS,
                           tasks: int | None = None) -> tuple[DataFrame, bool]:
    """Fact rows dealt out by time with a single shuffle, when the campaigns allow.

    A redelivered copy repeats its time as well as its id, so range-partitioning
    the events on ``(created_at, id)`` puts copies in the same task: duplicates
    are removed there without another shuffle, the campaign attributes are joined
    by broadcast, and each task holds one range of time, which the writer sorts. A range
    has about ``TASK_EVENTS`` events; give the number of ``tasks`` when counting the events
    would repeat costly work. The
    broadcast happens only after counting the campaign rows; above ``max_broadcast_rows``
    the plain build is returned instead. Returns ``(rows, in_time_ranges)``.
    """
    attributes, small = bounded_broadcast(campaign_attributes(campaigns), max_broadcast_rows)
    if not small:
        return fact_rows(events, campaigns, kind, keep_source_id), False
    enriched = (timed(events)
                .repartitionByRange(tasks or tasks_for(events), "created_at", "id")
                .dropDuplicates(["created_at", "id"])
                .join(attributes, "campaign_id", "inner")
                .withColumn("timestamp", to_second("created_at")))
    columns = FACT_COLUMNS[kind]
    if keep_source_id:
        columns = [F.col("id").alias("source_id"), *columns]
    return enriched.select(*columns), True
