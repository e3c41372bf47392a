"""Report jobs: each takes a session and the folder of source extracts.

Every job reads the extracts it needs with their declared schemas, derives the
daily rollups or per-campaign counts, and returns a lazy DataFrame; nothing is
collected. Validity (campaign and time present, campaign known) is applied on
aggregated rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.functions.columns import percent_or_zero, zero_if_null
from adstar.operators import attribution, billing, forecast
from adstar.operators import campaigns as camp
from adstar.operators import events as ev
from adstar.operators import kpis
from adstar.operators.calendar import time_dimension
from adstar.operators.sampling import click_stand_ins
from adstar.plans.common import inputs

# Campaign whose impressions are listed by ``campaign_impressions``: the always-on one.
ALWAYS_ON_CAMPAIGN = 1


def daily_ctr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Click-through rate per campaign and day from the two daily rollups, highest first."""
    data = inputs(spark, source_dir)
    return kpis.daily_ctr(data.daily_clicks(), data.daily_impressions())


def daily_impressions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full build of the impression rollup: valid impressions per campaign and day."""
    return inputs(spark, source_dir).daily_impressions()


def daily_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full build of the click rollup: valid clicks per campaign and day."""
    return inputs(spark, source_dir).daily_clicks()


def cost_per_click(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost of one click per campaign with clicks: ``clicks * bid / clicks``."""
    data = inputs(spark, source_dir)
    return kpis.cost_per_click(data.click_counts(), camp.dimension(data.sources.campaign))


def budget_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend (one bid per impression) and share of budget used per campaign."""
    data = inputs(spark, source_dir)
    return kpis.budget_utilization(data.impression_counts(), camp.dimension(data.sources.campaign))


def table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct ids of the four source tables in one row."""
    s = inputs(spark, source_dir).sources
    return kpis.table_counts(s.advertiser, s.campaign, s.impressions, s.clicks)


def overall_ctr(spark: SparkSession, source_dir: str) -> DataFrame:
    """All clicks over all impressions in percent; no row without impressions."""
    s = inputs(spark, source_dir).sources
    return kpis.overall_ctr(s.impressions, s.clicks)


def stats_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The statistics summary: source counts and overall CTR in one row."""
    s = inputs(spark, source_dir).sources
    return kpis.stats_summary(s.advertiser, s.campaign, s.impressions, s.clicks)


def campaign_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign with a known advertiser: names, lifetime counts, CTR; by id."""
    data = inputs(spark, source_dir)
    s = data.sources
    return kpis.campaign_stats(
        s.campaign, s.advertiser,
        ev.campaign_counts(s.impressions, "impressions", require_time=False),
        ev.campaign_counts(s.clicks, "clicks", require_time=False))


def campaign_impressions(spark: SparkSession, source_dir: str,
                         campaign_id: int = ALWAYS_ON_CAMPAIGN) -> DataFrame:
    """Distinct impressions of one campaign, times as stored (NULL kept)."""
    s = inputs(spark, source_dir).sources
    return ev.distinct_events(s.impressions.where(F.col("campaign_id") == F.lit(campaign_id)))


def campaign_ctr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime CTR per campaign from the rollups; NULL without impressions."""
    data = inputs(spark, source_dir)
    return kpis.campaign_ctr(data.daily_clicks(), data.daily_impressions())


def _period(spark: SparkSession, source_dir: str, grain: str) -> DataFrame:
    data = inputs(spark, source_dir)
    return kpis.ctr_by_period(data.daily_clicks(), data.daily_impressions(), grain)


def ctr_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """CTR per campaign and day, keeping one-sided days."""
    return _period(spark, source_dir, "day")


def weekly_ctr(spark: SparkSession, source_dir: str) -> DataFrame:
    """CTR per campaign and week (Monday start), keeping one-sided weeks."""
    return _period(spark, source_dir, "week")


def monthly_ctr(spark: SparkSession, source_dir: str) -> DataFrame:
    """CTR per campaign and month, keeping one-sided months."""
    return _period(spark, source_dir, "month")


def yearly_ctr(spark: SparkSession, source_dir: str) -> DataFrame:
    """CTR per campaign and year, keeping one-sided years."""
    return _period(spark, source_dir, "year")


def ctr_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """CTR per campaign and weekday (Monday = 0)."""
    data = inputs(spark, source_dir)
    return kpis.ctr_by_weekday(data.daily_clicks(), data.daily_impressions())


def events_by_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid events by calendar year, month and weekday through the daily calendar."""
    data = inputs(spark, source_dir)
    return kpis.events_by_calendar(data.daily_clicks(), data.daily_impressions(), time_dimension(spark))


def click_surplus_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign days with more clicks than impressions."""
    data = inputs(spark, source_dir)
    return kpis.click_surplus_days(data.daily_clicks(), data.daily_impressions())


def advertiser_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impressions, clicks, CTR and spend per advertiser and day."""
    data = inputs(spark, source_dir)
    return kpis.advertiser_daily_summary(data.daily_clicks(), data.daily_impressions(), data.sources.campaign)


def daily_spend_pacing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily spend and budget used to date per campaign."""
    data = inputs(spark, source_dir)
    return kpis.daily_spend_pacing(data.daily_clicks(), data.daily_impressions(), data.sources.campaign)


def campaign_budget_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each campaign is on budget."""
    data = inputs(spark, source_dir)
    return kpis.campaign_budget_status(data.sources.campaign, data.impression_counts(), data.click_counts())


def advertiser_ctr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime CTR and spend per advertiser."""
    data = inputs(spark, source_dir)
    s = data.sources
    return kpis.advertiser_ctr(s.advertiser, s.campaign, data.impression_counts(), data.click_counts())


def out_of_flight_impressions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid impressions outside each campaign's flight dates."""
    data = inputs(spark, source_dir)
    return kpis.out_of_flight(data.daily_impressions(), data.sources.campaign)


def idle_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns without any valid impression or click."""
    s = inputs(spark, source_dir).sources
    return kpis.idle_campaigns(s.campaign, ev.active_campaigns(s.impressions), ev.active_campaigns(s.clicks))


def approx_campaign_stats(spark: SparkSession, source_dir: str, rsd: float = 0.02) -> DataFrame:
    """Per-campaign counts and CTR from HyperLogLog++ distinct-count estimates.

    Sketches are merged map-side, so no shuffle carries individual ids; every
    campaign row is kept and a campaign without events gets exactly 0.
    """
    s = inputs(spark, source_dir).sources

    def estimate(events: DataFrame, name: str) -> DataFrame:
        return (events.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id")
                .agg(F.approx_count_distinct("id", rsd).alias(name)))

    return (s.campaign.select(F.col("id").alias("campaign_id"))
            .join(estimate(s.impressions, "impressions"), "campaign_id", "left")
            .join(estimate(s.clicks, "clicks"), "campaign_id", "left")
            .select("campaign_id", zero_if_null("impressions").alias("impressions"),
                    zero_if_null("clicks").alias("clicks"))
            .withColumn("ctr", percent_or_zero("clicks", "impressions")))


def approx_daily_impressions(spark: SparkSession, source_dir: str, rsd: float = 0.02) -> DataFrame:
    """Daily impressions per campaign from HyperLogLog++ estimates of distinct ids."""
    data = inputs(spark, source_dir)
    counts = (ev.timed(data.sources.impressions)
              .groupBy("campaign_id", F.to_date("created_at").alias("created_at"))
              .agg(F.approx_count_distinct("id", rsd).alias("count_of_impressions")))
    return ev.known(counts, data.keys)


def stratified_click_sample(spark: SparkSession, source_dir: str, ratio: float = 0.1,
                            seed: int = 42) -> DataFrame:
    """Stand-in clicks: an exact ``ratio`` of each campaign's impressions, 1-120 s later."""
    data = inputs(spark, source_dir)
    impressions = ev.timed(ev.distinct_events(data.sources.impressions))
    return click_stand_ins(impressions, ratio, seed, campaigns=data.keys)


def hourly_ctr(spark: SparkSession, source_dir: str) -> DataFrame:
    """CTR per campaign and hour of the day (dayparting)."""
    data = inputs(spark, source_dir)
    return kpis.ctr_by_hour(data.sources.impressions, data.sources.clicks, data.keys)


def budget_exhaustion(spark: SparkSession, source_dir: str) -> DataFrame:
    """The day each overspending campaign first passed its budget, and by how much."""
    data = inputs(spark, source_dir)
    return kpis.budget_exhaustion_from_daily(data.daily_clicks(), data.daily_impressions(), data.sources.campaign)


def advertiser_budget_pacing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily spend to date of each advertiser against its campaigns' summed budgets."""
    data = inputs(spark, source_dir)
    return kpis.advertiser_budget_pacing(data.daily_clicks(), data.daily_impressions(), data.sources.campaign)


def flight_pacing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign and day: budget used to date against the share of the flight elapsed."""
    data = inputs(spark, source_dir)
    return kpis.flight_pacing(data.daily_clicks(), data.daily_impressions(), data.sources.campaign)


def advertiser_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly invoice lines per advertiser and campaign, at the bid in force at each impression."""
    s = inputs(spark, source_dir).sources
    return billing.advertiser_invoices(s.impressions, billing.price_periods(s.campaign, s.campaign_updates), s.advertiser)


def click_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each valid click with the impression that it is credited to, if any."""
    data = inputs(spark, source_dir)
    return attribution.click_attribution(data.sources.clicks, data.sources.impressions, data.keys)


def attributed_ctr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign and day, the share of impressions that led to a click, and how soon."""
    data = inputs(spark, source_dir)
    return attribution.attributed_ctr(data.sources.clicks, data.sources.impressions, data.keys)


def hourly_spend_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """How a campaign's spend spreads over the hours of a flight day, to plan dayparting."""
    s = inputs(spark, source_dir).sources
    return kpis.hourly_spend_curve(s.impressions, s.campaign)


def campaign_change_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each change of a campaign did to its delivery, CTR and spend."""
    s = inputs(spark, source_dir).sources
    return billing.change_effect(s.impressions, s.clicks, billing.price_periods(s.campaign, s.campaign_updates))


def spend_forecast(spark: SparkSession, source_dir: str, at: date = date(2026, 12, 15), last: date = date(2026, 12, 31)) -> DataFrame:
    """Expected spend of every campaign from ``at`` to ``last``, to warn before its budget runs out."""
    data = inputs(spark, source_dir)
    return forecast.spend_forecast(data.daily_impressions(), data.sources.campaign, at, last)
