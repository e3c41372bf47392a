"""Results do not depend on the session's time zone: times are naive wall-clock values."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest
from adstar.plans.warehouse import Warehouse, fact_cutoff, load_fact
from adstar.sources.extracts import read_sources
from compare import compare

SQL_DIR = Path(__file__).resolve().parent.parent / "adstar" / "plans" / "sql"


@pytest.fixture
def new_york(spark):
    """A session zone with a daylight-saving change inside the event window (2026-11-01)."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_cutoff_literal_ignores_the_session_zone(new_york, spark, sf001, tmp_path):
    s = read_sources(spark, sf001)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load_fact(wh, "clicks", s.clicks.where("created_at <= timestamp_ntz'2026-11-01 01:30:00'"), s.campaign)
    cutoff = fact_cutoff(wh, "fact_clicks")
    assert cutoff is not None and cutoff <= datetime(2026, 11, 1, 1, 30, 1)
    load_fact(wh, "clicks", s.clicks, s.campaign)
    stored = wh.read("fact_clicks").where(f"timestamp > timestamp_ntz'{cutoff.isoformat(sep=' ')}'").count()
    expected = (s.clicks.dropDuplicates(["id"])
                .where("campaign_id IS NOT NULL AND created_at IS NOT NULL")
                .join(s.campaign.selectExpr("id AS campaign_id"), "campaign_id")
                .where(f"created_at > timestamp_ntz'{cutoff.isoformat(sep=' ')}'").count())
    assert stored == expected
