"""Different loads take turns on one warehouse and leave what a single full load leaves."""

from __future__ import annotations

import pytest

from adstar.operators import campaigns as camp
from adstar.plans.warehouse import Warehouse, full_load, load_daily, load_fact, refresh
from adstar.sources.extracts import SchemaMismatchError, read_sources
from fixture_tables import write_tables

TABLES = ["fact_impressions", "fact_clicks", "daily_impressions", "daily_clicks", "time_dimension"]


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """The folders of an early and of the whole source, and both as tables."""
    root = tmp_path_factory.mktemp("history")
    folders = write_tables(spark, str(root / "first"), batch=1), write_tables(spark, str(root / "full"))
    return folders, [read_sources(spark, f) for f in folders]


def contents(wh):
    return {name: sorted(map(tuple, wh.read(name).collect()), key=str) for name in TABLES}


@pytest.fixture(scope="module")
def expected(spark, tmp_path_factory, history):
    _, (_, full) = history
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("expected") / "wh"))
    full_load(wh, full.campaign, full.impressions, full.clicks)
    return contents(wh)


def scheduled(wh, s):
    for kind, events in (("impressions", s.impressions), ("clicks", s.clicks)):
        load_fact(wh, kind, events, s.campaign)
        load_daily(wh, kind, events, s.campaign)


def test_refresh_from_new_events_alone(spark, tmp_path, history, expected):
    _, (first, full) = history
    wh = Warehouse(spark, str(tmp_path / "wh"))
    refresh(wh, full.campaign, first.impressions, first.clicks)
    new = [now.join(before.select("id").distinct(), "id", "left_anti").select(*now.columns)
           for now, before in ((full.impressions, first.impressions), (full.clicks, first.clicks))]
    refresh(wh, full.campaign, *new)
    assert contents(wh) == expected


def test_a_repeated_full_load_leaves_no_old_months(spark, tmp_path, history):
    _, (first, full) = history
    wh = Warehouse(spark, str(tmp_path / "wh"))
    full_load(wh, full.campaign, full.impressions, full.clicks)
    full_load(wh, full.campaign, first.impressions, first.clicks)
    assert wh.read("fact_impressions").count() == sum(r[2] for r in wh.read("daily_impressions").collect())


def test_history_counts_a_row_in_both_extracts_once(history):
    _, (_, full) = history
    assert camp.history(full.campaign, full.campaign).count() == full.campaign.distinct().count()


def test_an_extract_with_a_differing_file_is_rejected(spark, tmp_path, history):
    _, (_, full) = history
    path = f"{tmp_path}/ad_clicks.parquet"
    full.clicks.write.parquet(path)
    full.clicks.selectExpr("id", "campaign_id", "created_at", "1 AS extra").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_sources(spark, str(tmp_path)).clicks.count()
