"""Key performance indicators over rollups, facts and per-campaign counts.

Every report aggregates before it joins: events are first reduced to one row per
campaign and day (the daily rollups) or per campaign, and only those rows meet
the campaign or advertiser tables. Click-through rate is the ratio of two
independent counts (a click carries no impression id), so it can exceed 100%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adstar import schemas
from adstar.functions.columns import (
    day_of,
    percent,
    percent_or_zero,
    period_start,
    weekday,
    zero_if_null,
)
from adstar.operators.events import known, spread, tasks_for, timed

COST = "decimal(31,2)"
TOTAL = "decimal(38,2)"


def daily_ctr(daily_clicks: DataFrame, daily_impressions: DataFrame) -> DataFrame:
    """CTR per campaign and day present in both rollups, highest first."""
    pairs = daily_clicks.join(daily_impressions, ["campaign_id", "created_at"], "inner")
    return (pairs
            .select("campaign_id", "created_at", "count_of_clicks", "count_of_impressions",
                    percent("count_of_clicks", "count_of_impressions").alias("ctr"))
            .orderBy(F.desc("ctr"), "campaign_id", "created_at"))


def combined_daily(daily_clicks: DataFrame, daily_impressions: DataFrame) -> DataFrame:
    """Both rollups on one row per campaign and day, 0 for a missing side.

    A union followed by a grouped sum, which pre-aggregates map-side, instead of a
    full outer join.
    """
    clicks = daily_clicks.select(
        "campaign_id", "created_at",
        F.col("count_of_clicks").cast("bigint").alias("clicks"), F.lit(0).cast("bigint").alias("impressions"))
    impressions = daily_impressions.select(
        "campaign_id", "created_at",
        F.lit(0).cast("bigint").alias("clicks"), F.col("count_of_impressions").cast("bigint").alias("impressions"))
    return (clicks.unionByName(impressions)
            .groupBy("campaign_id", "created_at")
            .agg(F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions")))


def ctr_by_period(daily_clicks: DataFrame, daily_impressions: DataFrame, grain: str) -> DataFrame:
    """CTR per campaign and day, week (from Monday), month or year.

    Periods with only clicks or only impressions are kept: 0.0 without clicks,
    NULL without impressions.
    """
    daily = combined_daily(daily_clicks, daily_impressions)
    return (daily.groupBy("campaign_id", period_start("created_at", grain).alias("period"))
            .agg(F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"))
            .select("campaign_id", "period", "clicks", "impressions",
                    percent("clicks", "impressions").alias("ctr")))


def ctr_by_weekday(daily_clicks: DataFrame, daily_impressions: DataFrame) -> DataFrame:
    """CTR per campaign and weekday (Monday = 0)."""
    daily = combined_daily(daily_clicks, daily_impressions)
    return (daily.groupBy("campaign_id", weekday("created_at").alias("weekday"))
            .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
            .select("campaign_id", "weekday", "impressions", "clicks",
                    percent("clicks", "impressions").alias("ctr")))


def campaign_ctr(daily_clicks: DataFrame, daily_impressions: DataFrame) -> DataFrame:
    """Lifetime CTR per campaign with any valid event; NULL without impressions."""
    daily = combined_daily(daily_clicks, daily_impressions)
    return (daily.groupBy("campaign_id")
            .agg(F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"))
            .select("campaign_id", "clicks", "impressions", percent("clicks", "impressions").alias("ctr")))


def click_surplus_days(daily_clicks: DataFrame, daily_impressions: DataFrame) -> DataFrame:
    """Campaign days with more clicks than impressions (CTR above 100%)."""
    daily = combined_daily(daily_clicks, daily_impressions)
    return (daily.where(F.col("clicks") > F.col("impressions"))
            .select("campaign_id", F.col("created_at").alias("day"), "clicks", "impressions",
                    (F.col("clicks") - F.col("impressions")).alias("surplus")))


def fact_counts(fact: DataFrame, column: str) -> DataFrame:
    """Rows per campaign of a fact table (one row per event)."""
    return fact.groupBy("campaign_id").agg(F.count(F.lit(1)).alias(column))


def cost_per_click(click_counts: DataFrame, dimension: DataFrame) -> DataFrame:
    """``clicks * bid / clicks`` per campaign with a click, as DECIMAL(10,2)."""
    joined = click_counts.join(dimension, "campaign_id", "inner")
    cost = (F.col("clicks") * F.col("bid")) / F.col("clicks")
    return joined.select("campaign_id", cost.cast(schemas.MONEY).alias("cost_per_click"))


def budget_utilization(impression_counts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Spend at the dimension's bid per impression and its share of the budget."""
    joined = impression_counts.join(dimension, "campaign_id", "inner")
    cost = (F.col("impressions") * F.col("bid")).cast(COST)
    return (joined.withColumn("cost", cost)
            .select("campaign_id", percent("cost", "budget").alias("budget_used_pct"), "cost", "budget"))


def distinct_id_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row with the number of distinct ids of each named table."""
    tagged = None
    for name, table in tables.items():
        ids = table.select(F.lit(name).alias("table_name"), "id")
        tagged = ids if tagged is None else tagged.unionByName(ids)
    counts = tagged.distinct().groupBy().pivot("table_name", list(tables)).count()
    return counts.select(*[zero_if_null(F.col(f"`{name}`")).alias(name) for name in tables])


def table_counts(advertiser: DataFrame, campaign: DataFrame,
                 impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    counts = distinct_id_counts({"advertisers": advertiser, "campaigns": campaign,
                                 "impressions": impressions, "clicks": clicks})
    return counts.select("advertisers", "campaigns", "impressions", "clicks")


def overall_ctr(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """All clicks over all impressions in percent; no row without impressions."""
    counts = distinct_id_counts({"impressions": impressions, "clicks": clicks})
    return counts.where(F.col("impressions") > 0).select(percent("clicks", "impressions").alias("ctr"))


def stats_summary(advertiser: DataFrame, campaign: DataFrame,
                  impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Source table counts and overall CTR (NULL without impressions) in one row."""
    counts = table_counts(advertiser, campaign, impressions, clicks)
    return counts.select("*", percent("clicks", "impressions").alias("ctr"))


def campaign_stats(campaign: DataFrame, advertiser: DataFrame,
                   impression_counts: DataFrame, click_counts: DataFrame) -> DataFrame:
    """Per campaign with a known advertiser: names, counts and CTR (0.0 without impressions)."""
    owners = advertiser.select(F.col("id").alias("advertiser_id"), F.col("name").alias("advertiser"))
    campaigns = campaign.select(F.col("id").alias("campaign_id"), "name", "advertiser_id")
    rows = (campaigns.join(owners, "advertiser_id", "inner")
            .join(impression_counts, "campaign_id", "left")
            .join(click_counts, "campaign_id", "left")
            .select(F.col("campaign_id").alias("id"), "name", "advertiser",
                    zero_if_null("impressions").alias("impressions"),
                    zero_if_null("clicks").alias("clicks")))
    return rows.withColumn("ctr", percent_or_zero("clicks", "impressions")).orderBy("id")


def with_campaign_counts(campaign: DataFrame, impression_counts: DataFrame,
                         click_counts: DataFrame) -> DataFrame:
    """Every campaign row with its valid impression and click counts (0 when none)."""
    return (campaign.withColumnRenamed("id", "campaign_id")
            .join(impression_counts, "campaign_id", "left")
            .join(click_counts, "campaign_id", "left")
            .withColumn("impressions", zero_if_null("impressions"))
            .withColumn("clicks", zero_if_null("clicks")))


def campaign_budget_status(campaign: DataFrame, impression_counts: DataFrame,
                           click_counts: DataFrame) -> DataFrame:
    """Whether each campaign is on budget: spend, cost per click, share, flag."""
    rows = with_campaign_counts(campaign, impression_counts, click_counts)
    cost = (F.col("impressions") * F.col("bid")).cast(COST)
    return (rows.withColumn("cost", cost)
            .select("campaign_id", "impressions", "clicks", "cost", "budget",
                    F.when(F.col("clicks") > 0, F.col("bid")).cast(schemas.MONEY).alias("cost_per_click"),
                    percent("cost", "budget").alias("budget_used_pct"),
                    (F.col("cost") > F.col("budget")).alias("over_budget")))


def advertiser_ctr(advertiser: DataFrame, campaign: DataFrame,
                   impression_counts: DataFrame, click_counts: DataFrame) -> DataFrame:
    """Lifetime CTR and spend per advertiser owning at least one campaign."""
    rows = with_campaign_counts(campaign, impression_counts, click_counts)
    per_owner = (rows.withColumn("spend", (F.col("impressions") * F.col("bid")).cast(COST))
                 .groupBy("advertiser_id")
                 .agg(F.count(F.lit(1)).alias("campaigns"),
                      F.sum("impressions").alias("impressions"),
                      F.sum("clicks").alias("clicks"),
                      F.sum("spend").cast(TOTAL).alias("spend")))
    owners = advertiser.select(F.col("id").alias("advertiser_id"), "name")
    return (per_owner.join(owners, "advertiser_id", "inner")
            .select("advertiser_id", "name", "campaigns", "impressions", "clicks",
                    percent("clicks", "impressions").alias("ctr"), "spend"))


def advertiser_daily_summary(daily_clicks: DataFrame, daily_impressions: DataFrame,
                             campaign: DataFrame) -> DataFrame:
    """Impressions, clicks, CTR and spend per advertiser and day."""
    daily = combined_daily(daily_clicks, daily_impressions)
    owners = campaign.select(F.col("id").alias("campaign_id"), "advertiser_id", "bid")
    return (daily.join(owners, "campaign_id", "inner")
            .groupBy("advertiser_id", F.col("created_at").alias("day"))
            .agg(F.sum("impressions").alias("impressions"),
                 F.sum("clicks").alias("clicks"),
                 F.sum(F.col("impressions") * F.col("bid")).cast(TOTAL).alias("spend"))
            .select("advertiser_id", "day", "impressions", "clicks",
                    percent("clicks", "impressions").alias("ctr"), "spend"))


def daily_spend_pacing(daily_clicks: DataFrame, daily_impressions: DataFrame,
                       campaign: DataFrame) -> DataFrame:
    """Daily spend and budget used to date per campaign.

    The running total is a window over one campaign's days, so its size is bounded
    by the number of calendar days, not by the number of events.
    """
    daily = combined_daily(daily_clicks, daily_impressions)
    money = campaign.select(F.col("id").alias("campaign_id"), "bid", "budget")
    to_date = Window.partitionBy("campaign_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = (daily.join(money, "campaign_id", "inner")
            .withColumnRenamed("created_at", "day")
            .withColumn("spend", (F.col("impressions") * F.col("bid")).cast(COST)))
    rows = rows.withColumn("spend_to_date", F.sum("spend").over(to_date).cast(TOTAL))
    return rows.select("campaign_id", "day", "impressions", "clicks", "spend", "spend_to_date",
                       percent("spend_to_date", "budget").alias("budget_used_pct"),
                       (F.col("spend_to_date") > F.col("budget")).alias("over_budget"))


def budget_exhaustion_from_daily(daily_clicks: DataFrame, daily_impressions: DataFrame,
                                 campaign: DataFrame) -> DataFrame:
    """First overspending day per campaign, with the budget and the overspend."""
    first = budget_exhaustion(daily_spend_pacing(daily_clicks, daily_impressions, campaign))
    budgets = campaign.select(F.col("id").alias("campaign_id"), "budget")
    return (first.join(budgets, "campaign_id", "inner")
            .select("campaign_id", "day", "spend_to_date", "budget",
                    (F.col("spend_to_date") - F.col("budget")).cast(TOTAL).alias("overspend"),
                    "budget_used_pct"))


def snapshot_spend(fact_impressions: DataFrame, current_campaigns: DataFrame) -> DataFrame:
    """Spend at the bid stored with each impression against spend at the latest bid."""
    stored = (fact_impressions.groupBy("campaign_id")
              .agg(F.count(F.lit(1)).alias("impressions"),
                   F.sum("bid").cast(TOTAL).alias("snapshot_cost")))
    latest = current_campaigns.select(F.col("id").alias("campaign_id"), F.col("bid").alias("latest_bid"))
    rows = (stored.join(latest, "campaign_id", "inner")
            .withColumn("current_cost", (F.col("impressions") * F.col("latest_bid")).cast(COST)))
    return rows.select("campaign_id", "impressions", "snapshot_cost", "current_cost",
                       (F.col("current_cost") - F.col("snapshot_cost")).cast(TOTAL).alias("difference"))


def events_by_calendar(daily_clicks: DataFrame, daily_impressions: DataFrame,
                       calendar: DataFrame) -> DataFrame:
    """Valid events sliced by calendar year, month and weekday.

    Events are first summed per day; the calendar holds one row per day of a fixed
    range, so its size is bounded by that range and it is broadcast.
    """
    per_day = (combined_daily(daily_clicks, daily_impressions)
               .groupBy("created_at")
               .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")))
    days = calendar.select(F.to_date("timestamp").alias("created_at"), "year", "month", "weekday")
    return (per_day.join(F.broadcast(days), "created_at", "inner")
            .groupBy("year", "month", "weekday")
            .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
            .select("year", "month", "weekday", "impressions", "clicks",
                    percent("clicks", "impressions").alias("ctr")))


def out_of_flight(daily_impressions: DataFrame, campaign: DataFrame) -> DataFrame:
    """Per campaign, valid impressions shown before its start or after its end date."""
    flights = campaign.select(F.col("id").alias("campaign_id"), "start_date", "end_date")
    day, n = F.col("created_at"), F.col("count_of_impressions")
    before = F.coalesce(day < F.col("start_date"), F.lit(False))
    after = F.coalesce(day > F.col("end_date"), F.lit(False))
    return (daily_impressions.join(flights, "campaign_id", "inner")
            .groupBy("campaign_id")
            .agg(F.sum(n).alias("impressions"),
                 F.sum(F.when(before, n).otherwise(0)).alias("before_start"),
                 F.sum(F.when(after, n).otherwise(0)).alias("after_end"),
                 F.sum(F.when(before | after, n).otherwise(0)).alias("outside"))
            .select("campaign_id", "impressions", "before_start", "after_end",
                    (F.col("outside").cast("double") / F.col("impressions").cast("double"))
                    .alias("share_outside")))


def idle_campaigns(campaign: DataFrame, active_impressions: DataFrame,
                   active_clicks: DataFrame) -> DataFrame:
    """Campaigns with no valid impression and no valid click."""
    active = active_impressions.unionByName(active_clicks).distinct()
    return (campaign.join(active.withColumnRenamed("campaign_id", "id"), "id", "left_anti")
            .select("id", "name", "advertiser_id", "start_date", "end_date"))


def ctr_by_hour(impressions: DataFrame, clicks: DataFrame, keys: DataFrame) -> DataFrame:
    """CTR per campaign and hour of the day (0-23) from distinct valid events.

    Hours need the event times, so the events are counted per (campaign, hour)
    directly; the counts are then checked against the known campaigns.
    """
    def per_hour(events: DataFrame, name: str) -> DataFrame:
        hours = timed(events).select("campaign_id", F.hour("created_at").alias("hour"), "id")
        counts = (spread(hours, tasks_for(events))
                  .groupBy("campaign_id", "hour")
                  .agg(F.count_distinct("id").alias(name)))
        return known(counts, keys)

    both = (per_hour(impressions, "impressions").withColumn("clicks", F.lit(0).cast("bigint"))
            .unionByName(per_hour(clicks, "clicks").withColumn("impressions", F.lit(0).cast("bigint"))))
    return (both.groupBy("campaign_id", "hour")
            .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
            .select("campaign_id", F.col("hour").cast("int").alias("hour"), "impressions", "clicks",
                    percent("clicks", "impressions").alias("ctr")))


def budget_exhaustion(pacing: DataFrame) -> DataFrame:
    """Per campaign that overspends: the first day its spend to date passes the budget.

    ``pacing`` is the output of :func:`daily_spend_pacing`; the result carries the
    spend to date on that day and the overspend (spend to date minus budget).
    """
    over = pacing.where(F.col("over_budget"))
    first = over.groupBy("campaign_id").agg(
        F.min_by(F.struct("day", "spend_to_date", "budget_used_pct"), F.col("day")).alias("f"))
    return first.select("campaign_id", F.col("f.day").alias("day"),
                        F.col("f.spend_to_date").alias("spend_to_date"),
                        F.col("f.budget_used_pct").alias("budget_used_pct"))


def advertiser_budget_pacing(daily_clicks: DataFrame, daily_impressions: DataFrame,
                             campaign: DataFrame) -> DataFrame:
    """Per advertiser and day: spend, spend to date and the share of its campaigns' budgets.

    Campaigns without an advertiser form their own group (NULL advertiser_id).
    The budget is the sum over all of the advertiser's campaigns; the running
    total is a window over one advertiser's days.
    """
    daily = combined_daily(daily_clicks, daily_impressions)
    owners = campaign.select(F.col("id").alias("campaign_id"), "advertiser_id", "bid")
    budgets = (campaign.groupBy("advertiser_id")
               .agg(F.sum("budget").cast(TOTAL).alias("budget")))
    per_day = (daily.join(owners, "campaign_id", "inner")
               .groupBy("advertiser_id", F.col("created_at").alias("day"))
               .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
                    F.sum(F.col("impressions") * F.col("bid")).cast(TOTAL).alias("spend")))
    to_date = Window.partitionBy("advertiser_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = (per_day.join(budgets, per_day["advertiser_id"].eqNullSafe(budgets["advertiser_id"]), "inner")
            .select(per_day["advertiser_id"], "day", "impressions", "clicks", "spend", "budget"))
    rows = rows.withColumn("spend_to_date", F.sum("spend").over(to_date).cast(TOTAL))
    return rows.select("advertiser_id", "day", "impressions", "clicks", "spend", "spend_to_date", "budget",
                       percent("spend_to_date", "budget").alias("budget_used_pct"),
                       (F.col("spend_to_date") > F.col("budget")).alias("over_budget"))


def flight_pacing(daily_clicks: DataFrame, daily_impressions: DataFrame, campaign: DataFrame) -> DataFrame:
    """Budget used to date against the share of the flight elapsed, per campaign and day.

    Only campaigns with a usable flight (both dates set, start not after end)
    appear. The elapsed share counts flight days up to and including the day,
    clamped to 0 before the start and to 100% after the end; a campaign is ahead
    of its flight when its budget used to date exceeds that share, or when it has
    spent anything without a budget.
    """
    pacing = daily_spend_pacing(daily_clicks, daily_impressions, campaign)
    flights = (campaign.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                              & (F.col("start_date") <= F.col("end_date")))
               .select(F.col("id").alias("campaign_id"), "start_date", "end_date"))
    length = F.datediff("end_date", "start_date") + 1
    elapsed = F.least(F.greatest(F.datediff("day", "start_date") + 1, F.lit(0)), length)
    return (pacing.join(flights, "campaign_id", "inner")
            .select("campaign_id", "day", "spend_to_date", "budget_used_pct",
                    (elapsed.cast("double") / length.cast("double") * 100).alias("flight_elapsed_pct"))
            .withColumn("ahead_of_flight", F.coalesce(F.col("budget_used_pct") > F.col("flight_elapsed_pct"),
                                                      F.col("spend_to_date") > 0)))


def hourly_spend_curve(impressions: DataFrame, campaign: DataFrame) -> DataFrame:
    """Per campaign and hour (always 24), the mean share of a day's spend over its flight days.

    A missing flight date leaves that side open. Only days with spend count, and each weighs
    the same. A campaign has one bid, so shares of spend are shares of impressions.
    """
    hours = timed(impressions).select("campaign_id", day_of("created_at").alias("day"), F.hour("created_at").alias("hour"), "id")
    hourly = (spread(hours, tasks_for(impressions))
              .groupBy("campaign_id", "day", "hour")
              .agg(F.count_distinct("id").alias("n")))
    flights = campaign.where(F.col("bid") != 0).select(F.col("id").alias("campaign_id"), "bid", "start_date", "end_date")
    in_flight = (F.coalesce(F.col("start_date") <= F.col("day"), F.lit(True))
                 & F.coalesce(F.col("day") <= F.col("end_date"), F.lit(True)))
    days = (hourly.join(flights, "campaign_id").where(in_flight)
            .groupBy("campaign_id", "bid", "day")
            .agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("hours")))
    shown = F.coalesce(F.element_at("hours", F.col("hour")), F.lit(0))
    return (days.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).withColumn("n", shown)
            .groupBy("campaign_id", "bid", "hour")
            .agg(F.count(F.lit(1)).alias("days"), F.sum("n").alias("n"), F.avg(F.col("n") / F.col("total")).alias("avg_share"))
            .select("campaign_id", "hour", "days", (F.col("n") * F.col("bid")).cast(COST).alias("spend"), "avg_share"))
