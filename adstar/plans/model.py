"""Star-schema builds: dimension, facts and campaign versions from the extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adstar.operators import campaigns as camp
from adstar.operators import facts
from adstar.plans.common import inputs
from adstar.session import job_folder, table_path
from adstar.sources import tables


def campaign_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The campaign snapshot projected to the dimension: id, bid, budget."""
    return camp.dimension(inputs(spark, source_dir).sources.campaign)


def fact_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each valid click with its campaign's advertiser and the time to the second."""
    s = inputs(spark, source_dir).sources
    return facts.fact_rows(s.clicks, s.campaign, "clicks")


def fact_impressions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each valid impression with advertiser, time to the second, bid and budget."""
    s = inputs(spark, source_dir).sources
    return facts.fact_rows(s.impressions, s.campaign, "impressions")


def impressions_with_flight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impressions of known campaigns with advertiser, money and flight dates."""
    s = inputs(spark, source_dir).sources
    return facts.with_flight(s.impressions, s.campaign)


def new_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns of the later extract missing from the dimension built from the snapshot."""
    s = inputs(spark, source_dir).sources
    latest = camp.current_campaigns(s.campaign_updates)
    return camp.missing_from(latest, camp.dimension(s.campaign))


def campaign_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the later extract into the snapshot and store the current campaign table.

    The merge is a pure function of the two extracts, so applying the same updates
    again gives the same table.
    """
    s = inputs(spark, source_dir).sources
    path = table_path(job_folder(spark, "campaign_upsert"), "campaign")
    tables.write_ordered(camp.current_campaigns(s.campaign, s.campaign_updates), path, ["id"], "overwrite")
    return spark.read.parquet(path)


def campaign_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every campaign version with the interval in which it was current."""
    s = inputs(spark, source_dir).sources
    return camp.history(s.campaign, s.campaign_updates)


def dimension_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension rows (from the snapshot) whose bid or budget no longer matches the source."""
    s = inputs(spark, source_dir).sources
    return camp.drift(camp.dimension(s.campaign), camp.current_campaigns(s.campaign, s.campaign_updates))
