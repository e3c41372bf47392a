"""All ten tables in one database: creating or loading them twice changes nothing."""

from __future__ import annotations

from adstar.plans.platform import Platform
from adstar.sources.extracts import read_sources


def test_a_repeated_setup_changes_nothing(spark, odd, tmp_path):
    s = read_sources(spark, odd)
    extracts = {"advertiser": s.advertiser, "campaign": s.campaign, "impressions": s.impressions, "clicks": s.clicks}
    platform = Platform(spark, str(tmp_path / "platform"), "adstar_repeated")
    platform.load(extracts)
    first = sorted(map(tuple, platform.listing().collect()))
    assert len(first) == 10 and spark.table("adstar_repeated.fact_clicks").count() == platform.warehouse.read("fact_clicks").count() > 0
    platform.create_tables()
    platform.load(extracts)
    assert sorted(map(tuple, platform.listing().collect())) == first
