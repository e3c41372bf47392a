"""Inputs shared by the jobs: sources, known campaigns and the two daily rollups."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adstar.operators import events as ev
from adstar.sources.extracts import Sources, read_sources


@dataclass
class Inputs:
    """Source extracts plus the derived frames most reports start from."""

    sources: Sources

    @property
    def keys(self) -> DataFrame:
        """Known campaign ids (the campaign snapshot)."""
        return ev.campaign_keys(self.sources.campaign)

    def daily_impressions(self) -> DataFrame:
        return ev.daily_counts(self.sources.impressions, self.keys, "count_of_impressions")

    def daily_clicks(self) -> DataFrame:
        return ev.daily_counts(self.sources.clicks, self.keys, "count_of_clicks")

    def impression_counts(self, require_time: bool = True) -> DataFrame:
        """Distinct impressions per known campaign (valid ones unless ``require_time=False``)."""
        counts = ev.campaign_counts(self.sources.impressions, "impressions", require_time)
        return ev.known(counts, self.keys)

    def click_counts(self, require_time: bool = True) -> DataFrame:
        counts = ev.campaign_counts(self.sources.clicks, "clicks", require_time)
        return ev.known(counts, self.keys)


def inputs(spark: SparkSession, source_dir: str) -> Inputs:
    return Inputs(read_sources(spark, source_dir))
