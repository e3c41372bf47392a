"""Any split of the input, refreshed batch by batch, equals one full load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adstar.operators import campaigns as camp
from adstar.plans.warehouse import Warehouse, full_load, refresh
from adstar.sources.extracts import read_sources


def snapshot(wh, table):
    return sorted(tuple(r) for r in wh.read(table).collect())


@pytest.fixture(scope="module")
def source(spark, sf001):
    return read_sources(spark, sf001)


@pytest.fixture(scope="module")
def expected(spark, source, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("full") / "wh"))
    current = camp.current_campaigns(source.campaign, source.campaign_updates)
    full_load(wh, current, source.impressions, source.clicks)
    return wh


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_three_random_batches_converge(spark, source, expected, tmp_path_factory, seed):
    """Events arrive in three batches split by a seeded hash of the id (copies stay together)."""
    def batch(events, upto):
        return events.where(F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(3)) <= upto)

    wh = Warehouse(spark, str(tmp_path_factory.mktemp(f"split{seed}") / "wh"))
    snapshot_only = camp.current_campaigns(source.campaign)
    current = camp.current_campaigns(source.campaign, source.campaign_updates)
    refresh(wh, snapshot_only, batch(source.impressions, 0), batch(source.clicks, 0))
    refresh(wh, current, batch(source.impressions, 1), batch(source.clicks, 1))
    refresh(wh, current, source.impressions, source.clicks)
    for table in ("daily_impressions", "daily_clicks", "campaign_dimension"):
        assert snapshot(wh, table) == snapshot(expected, table)
    for table in ("fact_impressions", "fact_clicks"):
        got = wh.fact_with_ids(table).select("source_id", "advertiser_id", "campaign_id", "timestamp")
        want = expected.fact_with_ids(table).select("source_id", "advertiser_id", "campaign_id", "timestamp")
        assert sorted(got.collect()) == sorted(want.collect())
