"""Invoices and the effect of campaign changes, by the campaign version in force at each event.

A campaign's versions become consecutive price periods. There are a few per campaign, so
they are broadcast to the events after counting them, and the events themselves are only
shuffled for their distinct count, spread over their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adstar.functions.columns import day_of, percent, period_start, zero_if_null
from adstar.operators.campaigns import versions
from adstar.operators.events import bounded_broadcast, spread, tasks_for, timed

AMOUNT = "decimal(31,2)"


def price_periods(campaign: DataFrame, campaign_updates: DataFrame) -> DataFrame:
    """``campaign_id, version, updated_at, bid, budget, advertiser_id, valid_from, valid_to`` of each campaign version.

    Versions are numbered from 1 by their time. The first version also holds before its own time (``valid_from`` is NULL) and the last
    one has no end. Of versions with the same time, the later extract's is used.
    """
    at_a_time = (versions(campaign, campaign_updates).groupBy("id", "updated_at")
                 .agg(F.max_by(F.struct("bid", "budget", "advertiser_id"), "source_rank").alias("v")))
    by_id = Window.partitionBy("id").orderBy(F.col("updated_at").asc_nulls_first())
    return at_a_time.select(
        F.col("id").alias("campaign_id"), F.row_number().over(by_id).alias("version"), "updated_at",
        "v.bid", "v.budget", "v.advertiser_id",
        F.when(F.row_number().over(by_id) > 1, F.col("updated_at")).alias("valid_from"),
        F.lead("updated_at").over(by_id).alias("valid_to"))


def with_version(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Events that have a campaign and a time, each with the campaign version in force at that time.

    They are dealt out by id, for the distinct counts that follow.
    """
    prices, _ = bounded_broadcast(periods.drop("updated_at"))
    at = F.col("created_at")
    matched = timed(events).join(prices, "campaign_id").where(
        (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))
    return spread(matched, tasks_for(events))


def advertiser_invoices(impressions: DataFrame, periods: DataFrame, advertiser: DataFrame) -> DataFrame:
    """One line per month, advertiser, campaign and bid with the impressions shown and their price.

    Amounts are not capped by the budget. Campaigns without an advertiser have lines of their own.
    """
    lines = (with_version(impressions, periods)
             .groupBy(period_start(day_of("created_at"), "month").alias("month"), "advertiser_id", "campaign_id", "bid")
             .agg(F.count_distinct("id").alias("impressions")))
    names = advertiser.select(F.col("id").alias("advertiser_id"), F.col("name").alias("advertiser_name"))
    return (lines.join(names, "advertiser_id", "left")
            .select("month", "advertiser_id", "advertiser_name", "campaign_id", "bid", "impressions",
                    (F.col("impressions") * F.col("bid")).cast(AMOUNT).alias("amount")))


def change_effect(impressions: DataFrame, clicks: DataFrame, periods: DataFrame) -> DataFrame:
    """Delivery, CTR and spend while each campaign version was in force, beside the version before.

    Versions without events have a row too. The CTR is missing without impressions.
    """
    key = ["campaign_id", "version"]
    shown = (with_version(impressions, periods).groupBy(*key, day_of("created_at").alias("day"))
             .agg(F.count_distinct("id").alias("n"))
             .groupBy(*key).agg(F.sum("n").alias("impressions"), F.count("day").alias("active_days")))
    clicked = with_version(clicks, periods).groupBy(*key).agg(F.count_distinct("id").alias("clicks"))
    before = Window.partitionBy("campaign_id").orderBy("version")
    return (periods.where(F.col("campaign_id").isNotNull()).join(shown, key, "left").join(clicked, key, "left")
            .withColumns({name: zero_if_null(name) for name in ("impressions", "clicks", "active_days")})
            .withColumn("ctr", percent("clicks", "impressions"))
            .select("campaign_id", "updated_at", "bid", "budget", "impressions", "clicks", "active_days",
                    (F.col("impressions") * F.col("bid")).cast(AMOUNT).alias("spend"), "ctr",
                    F.lag("bid").over(before).alias("previous_bid"), F.lag("ctr").over(before).alias("previous_ctr")))
