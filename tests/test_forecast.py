"""The spend forecast: rules on a few made-up campaigns, quality on the stored tables."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adstar.operators.forecast import spend_forecast
from adstar.plans import reports
from adstar.plans.common import inputs

AT, LAST = date(2026, 12, 15), date(2026, 12, 31)


def test_pace_follows_the_flight(spark):
    campaigns = [
        (1, date(2026, 12, 10), date(2026, 12, 20)),   # 5 flight days measured, 6 ahead
        (2, date(2026, 11, 1), date(2026, 12, 14)),    # over
        (3, None, None),                               # always on
        (4, date(2026, 12, 30), date(2027, 1, 5)),     # not begun: takes the median pace
        (5, date(2026, 12, 20), date(2026, 12, 18)),   # reversed flight
    ]
    rows = [(i, Decimal("2.00"), Decimal("100.00"), begin, end) for i, begin, end in campaigns]
    campaign = spark.createDataFrame(rows, "id long, bid decimal(10,2), budget decimal(10,2), start_date date, end_date date")
    shown = [(1, AT - timedelta(days=k), 10) for k in range(1, 6)] + [(2, AT - timedelta(days=k), 7) for k in range(1, 15)]
    shown += [(3, AT - timedelta(days=k), 3) for k in range(1, 15)] + [(1, date(2026, 11, 1), 4)]
    later = [(1, AT, 500), (4, LAST, 20), (4, LAST + timedelta(days=1), 1)]
    schema = "campaign_id long, created_at date, count_of_impressions long"

    def run(days):
        found = spend_forecast(spark.createDataFrame(days, schema), campaign, AT, LAST).collect()
        return {r["campaign_id"]: r for r in found}

    got = run(shown + later)
    assert {k: r["forecast_spend"] for k, r in got.items()} == {1: 120.0, 2: 0.0, 3: 102.0, 4: 28.0, 5: 0.0}
    assert {k: r["forecast_spend"] for k, r in run(shown).items()} == {k: r["forecast_spend"] for k, r in got.items()}
    assert (got[1]["spend_to_date"], got[1]["actual_spend"], got[4]["actual_spend"]) == (108, 1000, 40)
    assert [k for k, r in sorted(got.items()) if r["over_budget_expected"]] == [1, 2, 3]


def test_forecast_halves_the_error_of_a_plain_mean(spark, sf001):
    data = inputs(spark, sf001)
    recent = (data.daily_impressions().where(F.col("created_at").between(AT - timedelta(days=14), AT - timedelta(days=1)))
              .groupBy("campaign_id").agg((F.sum("count_of_impressions") / 14 * 17).alias("plain")))
    begun = data.sources.campaign.where(F.col("start_date") < F.lit(AT)).select(F.col("id").alias("campaign_id"), "bid")
    own, plain = (reports.spend_forecast(spark, sf001).join(begun, "campaign_id").join(recent, "campaign_id", "left")
                  .agg(F.sum(F.abs(F.col("forecast_spend") - F.col("actual_spend"))),
                       F.sum(F.abs(F.coalesce(F.col("plain"), F.lit(0)) * F.col("bid") - F.col("actual_spend")))).first())
    print(own, plain)
    assert own <= plain / 2


def test_forecast_of_odd_rows(spark, odd):
    found = reports.spend_forecast(spark, odd)
    assert found.where("forecast_spend IS NULL OR forecast_spend < 0 OR spend_to_date IS NULL").count() == 0
    assert found.count() == spark.read.parquet(f"{odd}/campaign.parquet").where("id IS NOT NULL").select("id").distinct().count()
