"""Streaming jobs over the event logs of a source folder.

Each run keeps its progress in a fresh checkpoint folder and writes its tables
under a fresh warehouse folder, both inside the shared checkpoint folder. The
streams stop once all available input is processed (``availableNow``); started
again with the same folders they resume where they stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adstar.plans.common import inputs
from adstar.plans.warehouse import Warehouse
from adstar.session import job_folder, table_path
from adstar.streaming import loads


def _folders(spark: SparkSession, job: str) -> tuple[Warehouse, str]:
    folder = job_folder(spark, job)
    return Warehouse(spark, table_path(folder, "warehouse")), table_path(folder, "checkpoint")


def streaming_fact_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Click fact (with source ids) loaded from the click log read as a stream."""
    wh, checkpoint = _folders(spark, "streaming_fact_clicks")
    campaigns = inputs(spark, source_dir).sources.campaign
    return loads.stream_facts(spark, source_dir, "clicks", campaigns, wh, checkpoint)


def streaming_fact_impressions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impression fact (with source ids) loaded from the impression log read as a stream."""
    wh, checkpoint = _folders(spark, "streaming_fact_impressions")
    campaigns = inputs(spark, source_dir).sources.campaign
    return loads.stream_facts(spark, source_dir, "impressions", campaigns, wh, checkpoint)


def streaming_daily_impressions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily impression rollup kept current from the impression stream."""
    wh, checkpoint = _folders(spark, "streaming_daily_impressions")
    campaigns = inputs(spark, source_dir).sources.campaign
    return loads.stream_daily(spark, source_dir, "impressions", campaigns, wh, checkpoint)


def streaming_daily_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily click rollup kept current from the click stream."""
    wh, checkpoint = _folders(spark, "streaming_daily_clicks")
    campaigns = inputs(spark, source_dir).sources.campaign
    return loads.stream_daily(spark, source_dir, "clicks", campaigns, wh, checkpoint)


def streaming_daily_ctr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily CTR kept current from both event streams."""
    wh, checkpoint = _folders(spark, "streaming_daily_ctr")
    campaigns = inputs(spark, source_dir).sources.campaign
    return loads.stream_daily_ctr(spark, source_dir, campaigns, wh, checkpoint)
