"""Incremental loads on the fixture tables: high-water marks, lossless refresh, admin."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from adstar.operators import campaigns as camp
from adstar.plans import admin
from adstar.plans.warehouse import (
    Warehouse,
    fact_cutoff,
    full_load,
    load_campaign_dimension,
    load_cutoffs,
    load_daily,
    load_fact,
    refresh,
    rollup_cutoff,
)
from adstar.sources.extracts import read_sources
from fixture_tables import write_tables


@pytest.fixture(scope="module")
def batches(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("batches")
    first = write_tables(spark, str(root / "first"), batch=1)
    full = write_tables(spark, str(root / "full"))
    return read_sources(spark, first), read_sources(spark, full)


def fresh(spark, tmp_path_factory, name):
    return Warehouse(spark, str(tmp_path_factory.mktemp(name) / "wh"))


def test_missing_target_has_no_cutoff(spark, tmp_path_factory):
    wh = fresh(spark, tmp_path_factory, "empty")
    assert fact_cutoff(wh, "fact_impressions") is None
    assert rollup_cutoff(wh, "daily_clicks") is None
    assert wh.create_tables() == ["time_dimension", "campaign_dimension", "fact_impressions",
                                  "fact_clicks", "daily_impressions", "daily_clicks"]
    assert wh.create_tables() == []
    assert [r["cutoff"] for r in load_cutoffs(wh).collect()] == [None] * 4


def test_fact_load_loses_the_gap_and_backdated_rows(spark, tmp_path_factory, batches):
    first, full = batches
    wh = fresh(spark, tmp_path_factory, "facts")
    assert load_fact(wh, "impressions", first.impressions, first.campaign) is None
    assert fact_cutoff(wh, "fact_impressions") == datetime(2024, 1, 31, 10, 0, 1)
    load_fact(wh, "impressions", full.impressions, full.campaign)
    stored = wh.read("fact_impressions").select("timestamp").collect()
    # ids 1, 2, 3, 4 then 8, 9, 10; 7 (inside the gap) and 11 (backdated) are lost
    assert sorted(r[0] for r in stored) == sorted([
        datetime(2024, 1, 30, 9), datetime(2024, 1, 31, 8), datetime(2024, 1, 31, 10), datetime(2024, 1, 31, 9),
        datetime(2024, 1, 31, 23, 59, 30), datetime(2024, 2, 1), datetime(2024, 2, 1, 12)])
    load_fact(wh, "impressions", full.impressions, full.campaign)
    assert wh.read("fact_impressions").count() == 7     # a rerun adds nothing


def test_daily_load_loses_the_open_day_and_midnight(spark, tmp_path_factory, batches):
    first, full = batches
    wh = fresh(spark, tmp_path_factory, "daily")
    load_daily(wh, "impressions", first.impressions, first.campaign)
    assert rollup_cutoff(wh, "daily_impressions") == datetime(2024, 2, 1)
    load_daily(wh, "impressions", full.impressions, full.campaign)
    load_daily(wh, "impressions", full.impressions, full.campaign)
    got = sorted(tuple(r) for r in wh.read("daily_impressions").collect())
    assert got == [(1, date(2024, 1, 30), 1), (1, date(2024, 1, 31), 2), (2, date(2024, 1, 31), 1),
                   (3, date(2024, 2, 1), 1)]
    months = [r[0] for r in spark.read.parquet(wh.path("daily_impressions")).select("yyyymm").distinct().collect()]
    assert sorted(months) == [202401, 202402]
    assert wh.read("daily_impressions", months=[202402]).count() == 1


def test_campaign_dimension_load_inserts_only(spark, tmp_path_factory, batches):
    _, full = batches
    wh = fresh(spark, tmp_path_factory, "dimension")
    load_campaign_dimension(wh, full.campaign)
    load_campaign_dimension(wh, camp.current_campaigns(full.campaign, full.campaign_updates))
    load_campaign_dimension(wh, camp.current_campaigns(full.campaign, full.campaign_updates))
    got = {r[0]: (str(r[1]), str(r[2])) for r in wh.read("campaign_dimension").collect()}
    assert len(got) == 6 and got[1] == ("1.10", "4.00") and got[6] == ("2.20", "25.00")


def full_result(spark, tmp_path_factory, full):
    wh = fresh(spark, tmp_path_factory, "fullload")
    current = camp.current_campaigns(full.campaign, full.campaign_updates)
    full_load(wh, current, full.impressions, full.clicks)
    return wh


def snapshot(wh, table):
    return sorted(tuple(r) for r in wh.read(table).collect())


def test_refresh_converges_on_a_full_load(spark, tmp_path_factory, batches):
    first, full = batches
    expected = full_result(spark, tmp_path_factory, full)
    wh = fresh(spark, tmp_path_factory, "refresh")
    refresh(wh, camp.current_campaigns(first.campaign), first.impressions, first.clicks)
    rewritten = refresh(wh, camp.current_campaigns(full.campaign, full.campaign_updates),
                        full.impressions, full.clicks)
    assert rewritten == {"daily_impressions": [202401, 202402], "daily_clicks": [202402]}
    for table in ("daily_impressions", "daily_clicks", "campaign_dimension"):
        assert snapshot(wh, table) == snapshot(expected, table)
    for table in ("fact_impressions", "fact_clicks"):
        ids = sorted(r[0] for r in wh.fact_with_ids(table).select("source_id").collect())
        assert ids == sorted(r[0] for r in expected.fact_with_ids(table).select("source_id").collect())
    # a rerun with no new input changes nothing
    again = refresh(wh, camp.current_campaigns(full.campaign, full.campaign_updates),
                    full.impressions, full.clicks)
    assert again == {"daily_impressions": [], "daily_clicks": []}
    assert snapshot(wh, "daily_impressions") == snapshot(expected, "daily_impressions")
    assert wh.read("fact_impressions").count() == expected.read("fact_impressions").count()


def test_refresh_completes_an_interrupted_run(spark, tmp_path_factory, batches):
    """Rollups are written before facts: a run that stops after the rollups is completed by the next."""
    first, full = batches
    current = camp.current_campaigns(full.campaign, full.campaign_updates)
    wh = fresh(spark, tmp_path_factory, "interrupted")
    refresh(wh, camp.current_campaigns(first.campaign), first.impressions, first.clicks)
    # as after a crash: rollups of the second run written, facts not
    from adstar.operators.facts import fact_rows
    from adstar.plans import warehouse as w
    keys = w.campaign_keys(current)
    for kind, events in (("impressions", full.impressions), ("clicks", full.clicks)):
        new = fact_rows(w.new_events(wh, kind, events, keys), current, kind, keep_source_id=True)
        w.recount_days(wh, kind, w.touched_days(new, "timestamp"), new)
    refresh(wh, current, full.impressions, full.clicks)
    expected = full_result(spark, tmp_path_factory, full)
    assert snapshot(wh, "daily_clicks") == snapshot(expected, "daily_clicks")
    assert wh.read("fact_clicks").count() == expected.read("fact_clicks").count()


def test_reset_requires_confirmation(spark, tmp_path_factory):
    folder = write_tables(spark, str(tmp_path_factory.mktemp("reset")))
    paths = {name: f"{folder}/{name}.parquet" for name in ("advertiser", "campaign", "ad_impressions", "ad_clicks")}
    unchanged = {r[0]: r[1] for r in admin.reset_tables(spark, paths, confirm=False).collect()}
    assert unchanged == {"advertiser": 2, "campaign": 5, "ad_impressions": 14, "ad_clicks": 5}
    with pytest.raises(admin.ConfirmationRequired):
        admin.reset_tables(spark, paths, confirm=False, strict=True)
    emptied = {r[0]: r[1] for r in admin.reset_tables(spark, paths, confirm=True).collect()}
    assert emptied == {"advertiser": 0, "campaign": 0, "ad_impressions": 0, "ad_clicks": 0}
    assert spark.read.parquet(paths["campaign"]).columns == [
        "id", "name", "bid", "budget", "start_date", "end_date", "advertiser_id", "updated_at", "created_at"]


def test_keyed_append_numbers_after_the_maximum(spark, tmp_path_factory):
    folder = write_tables(spark, str(tmp_path_factory.mktemp("keys")))
    path = f"{folder}/campaign.parquet"
    s = read_sources(spark, folder)
    # made-up arriving rows without keys; one has no creation time
    arriving = (s.campaign.withColumnRenamed("id", "arrival_order")
                .withColumn("created_at", F.when(F.col("arrival_order") == 3, F.lit(None))
                            .otherwise(F.col("created_at")))
                .repartition(3))
    keyed = admin.append_keyed(spark, path, arriving, ["created_at", "arrival_order"], datetime(2030, 1, 1))
    got = sorted((r["id"], r["name"], r["created_at"]) for r in keyed.collect())
    assert [g[0] for g in got] == [6, 7, 8, 9, 10]
    assert got[0][1:] == ("Campaign_2_1", datetime(2030, 1, 1))      # NULL time sorts first
    assert [g[1] for g in got[1:]] == ["Campaign_1_1", "Campaign_1_2", "Campaign_2_2", "Campaign_none"]
    assert spark.read.parquet(path).count() == 10


def test_fact_build_without_broadcast_gives_the_same_rows(spark, batches):
    from adstar.operators.facts import time_ordered_fact_rows

    _, full = batches
    small, ordered = time_ordered_fact_rows(full.impressions, full.campaign, "impressions", keep_source_id=True)
    large, shuffled = time_ordered_fact_rows(full.impressions, full.campaign, "impressions", keep_source_id=True,
                                             max_broadcast_rows=0)
    assert ordered and not shuffled
    assert sorted(small.collect()) == sorted(large.collect())
