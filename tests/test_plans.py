"""Physical plans: built-in operators only, filters and pruning reach the scan."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from adstar.plans import model, reports
from adstar.plans.warehouse import Warehouse, after, full_load
from adstar.sources.extracts import read_sources

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "MapInArrow")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = ["daily_ctr", "cost_per_click", "budget_utilization", "table_counts", "overall_ctr",
           "campaign_stats", "campaign_ctr", "weekly_ctr", "ctr_by_weekday", "events_by_calendar",
           "advertiser_daily_summary", "daily_spend_pacing", "campaign_budget_status", "advertiser_ctr",
           "out_of_flight_impressions", "idle_campaigns", "approx_campaign_stats",
           "stratified_click_sample"]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm_and_never_pair_rows(spark, sf001, name):
    text = plan_text(getattr(reports, name)(spark, sf001))
    assert not [n for n in PYTHON_NODES + PAIR_NODES if n in text]


def test_facts_stay_in_the_jvm(spark, sf001):
    text = plan_text(model.fact_impressions(spark, sf001))
    assert not [n for n in PYTHON_NODES + PAIR_NODES if n in text]


def test_cutoff_and_columns_reach_the_scan(spark, sf001):
    s = read_sources(spark, sf001)
    df = after(s.impressions, datetime(2026, 12, 15, 12)).select("id")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), GreaterThan(created_at,2026-12-15T12:00)]" in text
    campaign_scan = [line for line in plan_text(reports.cost_per_click(spark, sf001)).splitlines()
                     if "campaign.parquet" in line or "ReadSchema: struct<id:bigint,bid" in line]
    assert any("ReadSchema: struct<id:bigint,bid:decimal(10,2)>" in line for line in campaign_scan)


def test_month_filter_prunes_rollup_partitions(spark, sf001, tmp_path):
    s = read_sources(spark, sf001)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    full_load(wh, s.campaign, s.impressions, s.clicks)
    december = wh.read("daily_impressions", months=[202612])
    text = plan_text(december)
    assert "PartitionFilters: [isnotnull(yyyymm" in text and "202612" in text
    assert december.agg(F.min("created_at")).first()[0].month == 12


def test_hot_campaign_is_not_a_single_task_group(spark, sf001):
    """Distinct counts shuffle on (campaign, day, id) first, not on the campaign alone."""
    text = plan_text(reports.daily_ctr(spark, sf001))
    assert "hashpartitioning(campaign_id#" in text
    assert any("hashpartitioning(campaign_id" in line and "id#" in line.split("hashpartitioning")[1]
               for line in text.splitlines() if "Exchange hashpartitioning" in line)


def test_sizing_settings_scale_with_the_input():
    from adstar.session import sizing_settings

    small = sizing_settings(10 * 1024**2, 8)
    large = sizing_settings(100 * 1024**4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
