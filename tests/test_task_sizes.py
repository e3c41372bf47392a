"""However long a log is, the tasks that tell its events apart stay small."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from adstar import schemas
from adstar.operators import billing, kpis
from adstar.operators import events as ev
from adstar.operators.facts import time_ordered_fact_rows


@pytest.fixture
def log(spark, monkeypatch):
    """A thousand impressions of one campaign, each delivered twice, for tasks of 200 rows."""
    monkeypatch.setattr(ev, "TASK_EVENTS", 200)
    return spark.range(2000).select(
        (F.col("id") % 1000).alias("id"), F.lit(1).cast("bigint").alias("campaign_id"),
        F.expr("TIMESTAMP_NTZ '2026-12-01 00:00:00' + make_dt_interval(0, 0, 0, id % 1000)").alias("created_at"))


@pytest.fixture
def campaign(spark):
    row = {"id": 1, "name": "one", "bid": None, "budget": None}
    rows = spark.createDataFrame([tuple(row.get(f.name) for f in schemas.SOURCES["campaign"].fields)], schemas.SOURCES["campaign"])
    return rows.withColumns({"bid": F.lit(2).cast("decimal(10,2)"), "budget": F.lit(9).cast("decimal(10,2)")})


def test_fact_rows_lie_in_small_time_ranges(log, campaign):
    rows, in_ranges = time_ordered_fact_rows(log, campaign, "impressions", keep_source_id=True)
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert in_ranges and sum(sizes) == 1000 and len(sizes) == 10 and max(sizes) < 200


def counted_in(df, capsys) -> list[int]:
    """Numbers of tasks among which the plan deals out events by their id alone."""
    df.explain()
    return [int(n) for n in re.findall(r"hashpartitioning\(id#\d+L?, (\d+)\)", capsys.readouterr().out)]


def test_daily_counts_in_small_tasks(log, campaign, capsys):
    counts = ev.daily_counts(log, ev.campaign_keys(campaign), "n")
    assert counted_in(counts, capsys) == [10]
    assert [r["n"] for r in counts.collect()] == [1000]


def test_hourly_curve_in_small_tasks(log, campaign, capsys):
    curve = kpis.hourly_spend_curve(log, campaign)
    assert counted_in(curve, capsys) == [10]
    assert {r["hour"]: float(r["spend"]) for r in curve.collect()} == {0: 2000.0} | {h: 0.0 for h in range(1, 24)}


def test_change_effect_in_small_tasks(log, campaign, capsys):
    periods = billing.price_periods(campaign, campaign.limit(0).select(*schemas.SOURCES["campaign_updates"].fieldNames()))
    effect = billing.change_effect(log, log.where("id < 100"), periods)
    assert 10 in counted_in(effect, capsys)
    assert [(r["impressions"], r["clicks"]) for r in effect.collect()] == [(1000, 100)]
