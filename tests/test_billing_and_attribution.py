"""Hand-computed invoices, click credits, spend curves and source table loads on the small fixture tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from adstar import schemas
from adstar.operators.attribution import click_attribution
from adstar.plans import admin, reports
from adstar.sources.extracts import read_sources
from fixture_tables import write_tables


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("edge")))


def test_invoices_use_the_bid_in_force(spark, edge):
    january, february = date(2024, 1, 1), date(2024, 2, 1)
    got = {tuple(r)[0:1] + tuple(r)[3:] for r in reports.advertiser_invoices(spark, edge).collect()}
    assert got == {
        (january, 1, Decimal("1.10"), 4, Decimal("4.40")), (january, 1, Decimal("1.20"), 1, Decimal("1.20")),
        (january, 2, Decimal("3.00"), 2, Decimal("6.00")), (february, 2, Decimal("3.00"), 1, Decimal("3.00")),
        (february, 3, Decimal("0.50"), 1, Decimal("0.50")), (february, 6, Decimal("2.20"), 1, Decimal("2.20"))}


def test_clicks_are_credited_across_midnight(spark, edge):
    assert sorted(map(tuple, reports.click_attribution(spark, edge).collect())) == [
        (1, 1, 1, "first"), (2, 1, 1, "repeated"), (3, 1, 2, "first"), (4, 1, 8, "first")]


def test_credit_at_the_edges_of_the_two_minutes(spark):
    at = datetime(2024, 1, 1, 12)
    # made-up events: impressions 1 and 2 at the same time, clicks around both ends of the window
    impressions = spark.createDataFrame([(1, 1, at), (2, 1, at), (3, 2, at)], schemas.EVENT)
    seconds = {1: 0.999999, 2: 1, 3: 120, 4: 120.000001}
    clicks = spark.createDataFrame([(k, 1, at + timedelta(seconds=s)) for k, s in seconds.items()], schemas.EVENT)
    keys = spark.createDataFrame([(1,), (2,)], "campaign_id long")
    assert sorted((r[0], r[2], r[3]) for r in click_attribution(clicks, impressions, keys).collect()) == [
        (1, None, "unmatched"), (2, 2, "first"), (3, 2, "repeated"), (4, None, "unmatched")]


def test_spend_curve_has_every_hour_of_flight_days(spark, edge):
    got = {(r[0], r[1]): tuple(r)[2:] for r in reports.hourly_spend_curve(spark, edge).collect()}
    assert len(got) == 48                                     # campaign 3 has a reversed flight
    assert got[1, 9] == (1, Decimal("1.10"), 1.0) and got[1, 8] == (1, Decimal("0.00"), 0.0)
    assert got[2, 12] == (3, Decimal("2.50"), pytest.approx(1 / 3))


def test_source_tables_take_what_is_missing(spark, edge, tmp_path):
    s = read_sources(spark, edge)
    extracts = {"advertiser": s.advertiser, "campaign": s.campaign, "impressions": s.impressions, "clicks": s.clicks}
    part = extracts | {"impressions": s.impressions.where("id < 5")}
    expected = [("advertiser", 2, 0), ("campaign", 5, 0), ("clicks", 4, 0), ("impressions", 11, 2)]
    admin.load_source_tables(spark, str(tmp_path), part)
    for _ in range(2):
        assert sorted(map(tuple, admin.load_source_tables(spark, str(tmp_path), extracts).collect())) == expected
