"""Forecast of campaign spend from flight dates and recent delivery.

Campaigns deliver at a steady pace during their flight and next to nothing outside it. So the
pace of the last days is measured apart for days inside and outside the flight, and each is
applied to the days of that kind that lie ahead.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstar.functions.columns import zero_if_null
from adstar.operators.billing import AMOUNT

#: Days before the forecast from which the pace is measured.
RECENT_DAYS = 14


def flight_days(first: date, last: date) -> Column:
    """Days from ``first`` to ``last`` inside a campaign's flight; a missing date leaves that end open."""
    begin = F.greatest(F.lit(first), "start_date")
    end = F.least(F.lit(last), "end_date")
    return F.greatest(F.lit(0), F.datediff(end, begin) + 1)


def spend_forecast(daily_impressions: DataFrame, campaign: DataFrame, at: date, last: date) -> DataFrame:
    """Spend before ``at``, and expected and real spend from then to ``last``, for every campaign.

    ``daily_impressions`` are ``campaign_id, created_at (date), count_of_impressions``. A campaign
    that has not had a flight day in the recent past, but will have one, is expected to deliver
    what the median campaign does on a flight day. Nothing from ``at`` on enters the forecast.
    """
    since = at - timedelta(days=RECENT_DAYS)
    day, shown = F.col("created_at"), F.col("count_of_impressions")
    in_flight = (F.coalesce(day >= F.col("start_date"), F.lit(True)) & F.coalesce(day <= F.col("end_date"), F.lit(True)))
    recent = (day >= F.lit(since)) & (day < F.lit(at))
    flights = campaign.select(F.col("id").alias("campaign_id"), "bid", "budget", "start_date", "end_date").where("campaign_id IS NOT NULL")

    def total(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, shown).otherwise(0)).alias(name)

    sums = (daily_impressions.join(flights.select("campaign_id", "start_date", "end_date"), "campaign_id").groupBy("campaign_id")
            .agg(total(day < F.lit(at), "before"), total((day >= F.lit(at)) & (day <= F.lit(last)), "after"),
                 total(recent & in_flight, "inside"), total(recent & ~in_flight, "outside")))
    past, ahead = flight_days(since, at - timedelta(days=1)), flight_days(at, last)
    paced = (flights.join(sums, "campaign_id", "left")
             .withColumns({name: zero_if_null(name) for name in ("before", "after", "inside", "outside")})
             .withColumns({"past": past, "ahead": ahead})
             .withColumn("pace", F.when(F.col("past") > 0, F.col("inside") / F.col("past")))
             .withColumn("idle_pace", F.when(F.col("past") < RECENT_DAYS, F.col("outside") / (RECENT_DAYS - F.col("past")))))
    median = paced.agg(F.percentile_approx("pace", 0.5)).scalar()
    expected = (F.col("ahead") * F.coalesce(F.col("pace"), median, F.lit(0.0))
                + ((last - at).days + 1 - F.col("ahead")) * F.coalesce("idle_pace", F.lit(0.0)))
    price = F.coalesce("bid", F.lit(0))
    return (paced.select("campaign_id", (F.col("before") * price).cast(AMOUNT).alias("spend_to_date"),
                         (expected * price.cast("double")).alias("forecast_spend"),
                         (F.col("after") * price).cast(AMOUNT).alias("actual_spend"), "budget")
            .withColumn("over_budget_expected", F.col("spend_to_date").cast("double") + F.col("forecast_spend") > F.col("budget").cast("double")))
