"""Click attribution: which impression most likely led to a click.

A click carries no impression id, so it is credited to the campaign's latest impression in
the two minutes before it. Both logs are cut into two-minute slots of one campaign, and
within a slot one pass in time order hands every click the last impression before it. A slot
also gets the last impression of the slot before, which is all that a click can need from
there. So a busy campaign is spread over as many groups as it has slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstar.functions.columns import day_of, percent, plus_seconds, zero_if_null
from adstar.operators.events import daily_counts, timed, valid_events

#: A click follows its impression by at least and at most so many seconds.
SOONEST, LATEST = 1, 120


def _slot(ts: str) -> Column:
    """Number of the two-minute slot of a wall-clock time; slots are as long as ``LATEST``."""
    minutes = F.hour(ts) * 60 + F.minute(ts)
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")) * 720 + F.floor(minutes / 2)


def credited_clicks(clicks: DataFrame, impressions: DataFrame, campaign_keys: DataFrame) -> DataFrame:
    """``campaign_id, click, impression`` for every valid click, each event as ``(at, id)``.

    Among impressions at the same time the one with the greatest id is credited. ``impression``
    is NULL when none was shown in time.
    """
    shown = timed(impressions).select("campaign_id", _slot("created_at").alias("slot"), F.col("created_at").alias("at"),
                                      F.struct(F.col("created_at").alias("at"), "id").alias("impression"))
    last = (shown.groupBy("campaign_id", "slot").agg(F.max("impression").alias("impression"))
            .select("campaign_id", (F.col("slot") + 1).alias("slot"), F.col("impression.at").alias("at"), "impression"))
    # a click is placed where the latest impression that it may follow would be
    clicked = (valid_events(clicks, campaign_keys)
               .withColumn("at", plus_seconds("created_at", -SOONEST))
               .select("campaign_id", _slot("at").alias("slot"), "at",
                       F.struct(F.col("created_at").alias("at"), "id").alias("click")))
    in_time = (Window.partitionBy("campaign_id", "slot").orderBy("at", F.col("click").isNotNull(), "impression.id")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (shown.unionByName(last).unionByName(clicked, allowMissingColumns=True)
             .withColumn("impression", F.last("impression", ignorenulls=True).over(in_time))
             .where(F.col("click").isNotNull()))
    near = F.col("impression.at") >= plus_seconds("click.at", -LATEST)
    return found.select("campaign_id", "click", F.when(near, F.col("impression")).alias("impression"))


def click_attribution(clicks: DataFrame, impressions: DataFrame, campaign_keys: DataFrame) -> DataFrame:
    """``click_id, campaign_id, impression_id, status`` for every valid click.

    ``status`` is ``unmatched`` without an impression, ``first`` for the earliest click of an
    impression (the smallest id on equal times) and ``repeated`` for its other clicks.
    """
    credited = (credited_clicks(clicks, impressions, campaign_keys)
                .select("campaign_id", "click", F.col("impression.id").alias("impression_id")))
    # clicks without an impression are groups of their own, not one large group
    same = Window.partitionBy("impression_id", F.when(F.col("impression_id").isNull(), F.col("click.id")))
    status = (F.when(F.col("impression_id").isNull(), "unmatched")
              .when(F.min("click").over(same) == F.col("click"), "first").otherwise("repeated"))
    return credited.select(F.col("click.id").alias("click_id"), "campaign_id", "impression_id", status.alias("status"))


def attributed_ctr(clicks: DataFrame, impressions: DataFrame, campaign_keys: DataFrame) -> DataFrame:
    """``campaign_id, day, impressions, clicked, attributed_ctr, median_seconds`` per day of valid impressions.

    An impression counts once in ``clicked`` however often it was clicked, and on its own day
    even if the click came after midnight. So the rate stays within 100%, unlike the daily
    click-through rate. ``median_seconds`` is the time to an impression's earliest click.
    """
    gap = "first_click - impression.at"
    clicked = (credited_clicks(clicks, impressions, campaign_keys).where("impression IS NOT NULL")
               .groupBy("campaign_id", "impression").agg(F.min("click.at").alias("first_click"))
               .select("campaign_id", day_of("impression.at").alias("day"),
                       F.expr(f"CAST(EXTRACT(MINUTE FROM {gap}) * 60 + EXTRACT(SECOND FROM {gap}) AS DOUBLE)").alias("seconds"))
               .groupBy("campaign_id", "day").agg(F.count(F.lit(1)).alias("clicked"), F.median("seconds").alias("median_seconds")))
    shown = daily_counts(impressions, campaign_keys, "impressions").withColumnRenamed("created_at", "day")
    return (shown.join(clicked, ["campaign_id", "day"], "left")
            .select("campaign_id", "day", "impressions", zero_if_null("clicked").alias("clicked"),
                    percent(zero_if_null("clicked"), "impressions").alias("attributed_ctr"), "median_seconds"))
