"""Hand-computed results on the small fixture tables (see fixture_tables.py)."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from adstar.operators import campaigns as camp
from adstar.plans import model, reports, storage
from fixture_tables import write_tables


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("edge")))


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


D = date


def test_daily_rollups(spark, edge):
    assert rows(reports.daily_clicks(spark, edge), "campaign_id", "created_at") == [
        (1, D(2024, 1, 30), 2), (1, D(2024, 1, 31), 1), (1, D(2024, 2, 1), 1)]
    assert rows(reports.daily_impressions(spark, edge), "campaign_id", "created_at") == [
        (1, D(2024, 1, 30), 1), (1, D(2024, 1, 31), 4), (2, D(2024, 1, 29), 1),
        (2, D(2024, 1, 31), 1), (2, D(2024, 2, 1), 1), (3, D(2024, 2, 1), 1)]


def test_counts_and_overall_ctr(spark, edge):
    assert rows(reports.table_counts(spark, edge)) == [(2, 5, 13, 4)]
    assert rows(reports.overall_ctr(spark, edge)) == [(4 / 13 * 100,)]
    assert rows(reports.stats_report(spark, edge)) == [(2, 5, 13, 4, 4 / 13 * 100)]


def test_campaign_stats_counts_events_without_time(spark, edge):
    got = rows(reports.campaign_stats(spark, edge))
    assert [(r[0], r[3], r[4], r[5]) for r in got] == [
        (1, 5, 4, 80.0), (2, 4, 0, 0.0), (3, 1, 0, 0.0), (4, 0, 0, 0.0)]
    assert got[0][1:3] == ("Campaign_1_1", "Advertiser A")


def test_daily_ctr_keeps_pairs_only_and_sorts(spark, edge):
    assert rows(reports.daily_ctr(spark, edge)) == [
        (1, D(2024, 1, 30), 2, 1, 200.0), (1, D(2024, 1, 31), 1, 4, 25.0)]


def test_money(spark, edge):
    assert rows(reports.cost_per_click(spark, edge)) == [(1, Decimal("1.10"))]
    assert rows(reports.budget_utilization(spark, edge), "campaign_id") == [
        (1, 137.5, Decimal("5.50"), Decimal("4.00")),
        (2, 7.5, Decimal("7.50"), Decimal("100.00")),
        (3, None, Decimal("0.50"), Decimal("0.00"))]
    status = {r[0]: r for r in rows(reports.campaign_budget_status(spark, edge))}
    assert status[3][-1] is True and status[3][-2] is None      # zero budget with spend
    assert status[4][1:4] == (0, 0, Decimal("0.00")) and status[4][5] is None
    assert status[1][-1] is True and status[2][-1] is False


def test_monthly_ctr_keeps_one_sided_months(spark, edge):
    assert rows(reports.monthly_ctr(spark, edge), "campaign_id", "period") == [
        (1, D(2024, 1, 1), 3, 5, 60.0), (1, D(2024, 2, 1), 1, 0, None),
        (2, D(2024, 1, 1), 0, 2, 0.0), (2, D(2024, 2, 1), 0, 1, 0.0), (3, D(2024, 2, 1), 0, 1, 0.0)]


def test_weekly_periods_start_on_monday(spark, edge):
    periods = {r[1] for r in rows(reports.weekly_ctr(spark, edge))}
    assert periods == {D(2024, 1, 29)} and D(2024, 1, 29).weekday() == 0


def test_click_surplus_includes_days_without_impressions(spark, edge):
    assert rows(reports.click_surplus_days(spark, edge), "day") == [
        (1, D(2024, 1, 30), 2, 1, 1), (1, D(2024, 2, 1), 1, 0, 1)]


def test_out_of_flight_counts_reversed_flights_both_ways(spark, edge):
    got = {r[0]: r[1:] for r in rows(reports.out_of_flight_impressions(spark, edge))}
    assert got[1] == (5, 0, 4, 0.8)            # flight is one day, 01-30
    assert got[2] == (3, 0, 0, 0.0)            # no flight
    assert got[3] == (1, 1, 1, 1.0)            # reversed: before the start and after the end


def test_idle_campaigns(spark, edge):
    assert [r[0] for r in rows(reports.idle_campaigns(spark, edge), "id")] == [4, 5]


def test_facts_truncate_to_second_and_keep_equal_rows(spark, edge):
    facts = rows(model.fact_impressions(spark, edge), "timestamp")
    assert len(facts) == 9
    assert (1, 1, datetime(2024, 1, 31, 10, 0, 0), Decimal("1.10"), Decimal("4.00")) in facts
    assert facts.count((1, 1, datetime(2024, 1, 31, 10, 0, 0), Decimal("1.10"), Decimal("4.00"))) == 2


def test_current_versions_and_history(spark, edge):
    current = {r[0]: r for r in rows(model.campaign_upsert(spark, edge))}
    assert current[1][2] == Decimal("1.20")    # later version wins
    assert current[2][2] == Decimal("3.00")    # any time ranks above an unknown one
    assert current[6][2] == Decimal("2.20")
    assert len(current) == 6
    history = rows(model.campaign_history(spark, edge), "id", "updated_at")
    assert [r for r in history if r[0] == 1] == [
        (1, None, Decimal("1.10"), Decimal("4.00"), D(2024, 1, 30), datetime(2024, 1, 31, 12), False),
        (1, datetime(2024, 1, 31, 12), Decimal("1.20"), Decimal("4.00"), None, None, True)]


def test_new_campaigns_and_drift(spark, edge):
    assert rows(model.new_campaigns(spark, edge)) == [(6, Decimal("2.20"), Decimal("25.00"))]
    assert rows(model.dimension_drift(spark, edge), "campaign_id") == [
        (1, Decimal("1.10"), Decimal("1.20"), Decimal("4.00"), Decimal("4.00")),
        (2, Decimal("2.50"), Decimal("3.00"), Decimal("100.00"), Decimal("90.00"))]


def test_upsert_is_idempotent(spark, edge):
    s = model.inputs(spark, edge).sources
    once = camp.current_campaigns(s.campaign, s.campaign_updates)
    twice = camp.current_campaigns(once, s.campaign_updates)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_orphans_first_reason_wins(spark, edge):
    got = sorted(rows(storage.orphan_events(spark, edge)), key=str)
    assert ("ad_impressions", "null_time", None, 1) in got
    assert ("ad_impressions", "null_campaign", D(2024, 1, 31), 1) in got
    assert ("ad_impressions", "unknown_campaign", D(2024, 1, 30), 1) in got
    assert ("ad_impressions", "unknown_campaign", D(2024, 2, 1), 1) in got   # campaign 6 only in updates
    assert not [r for r in got if r[0] == "ad_clicks"]


def test_constraints_and_quarantine(spark, edge):
    got = {(r[0], r[1]): r[2] for r in rows(storage.constraint_violations(spark, edge))}
    assert len(got) == 11
    assert got[("ad_impressions", "primary_key")] == 1 and got[("ad_clicks", "primary_key")] == 1
    assert got[("ad_impressions", "foreign_key")] == 2 and got[("campaign", "foreign_key")] == 0
    quarantined = set(rows(storage.source_extract_validated(spark, edge)))
    assert quarantined == {("ad_impressions", 2, "repeated_id"), ("ad_clicks", 3, "repeated_id"),
                           ("ad_impressions", 12, "unknown_campaign"), ("ad_impressions", 13, "unknown_campaign")}


def test_violations_are_counted_while_rows_are_staged(spark, tmp_path):
    advertiser = spark.createDataFrame([(1, "a"), (2, "b" * 256)], "id long, name string")
    campaign = spark.createDataFrame([(1, "c", 1.0, 2.0, 1), (2, None, 1.0, 2.0, 9), (3, "d", 1.0, 2.0, None)],
                                     "id long, name string, bid double, budget double, advertiser_id long")
    events = spark.createDataFrame([(1, 1), (1, 1), (2, 7), (2, 7), (3, None)], "id long, campaign_id long")
    storage.validate_extracts(spark, str(tmp_path), advertiser, campaign, events, events.limit(0))
    stored = {name: spark.read.parquet(str(tmp_path / name)) for name in ("quarantine", "violations")}
    counted = stored["quarantine"].groupBy("table_name", "reason").count()
    assert set(rows(counted)) == set(rows(stored["violations"])) == {
        ("advertiser", "name_too_long", 1), ("campaign", "null_required", 1), ("campaign", "unknown_advertiser", 1),
        ("ad_impressions", "repeated_id", 2), ("ad_impressions", "unknown_campaign", 1)}
    kept = {name: {r["id"] for r in spark.read.parquet(str(tmp_path / "staging" / name)).collect()}
            for name in ("advertiser", "campaign", "ad_impressions", "ad_clicks")}
    assert kept == {"advertiser": {1}, "campaign": {1, 3}, "ad_impressions": {1, 3}, "ad_clicks": set()}


def test_duplicates_listed_with_copies(spark, edge):
    assert sorted(rows(storage.duplicate_event_ids(spark, edge))) == [
        ("ad_clicks", 3, 2, 1, datetime(2024, 1, 31, 8, 0, 45)),
        ("ad_impressions", 2, 2, 1, datetime(2024, 1, 31, 8, 0, 0))]


def test_calendar_and_events_by_calendar(spark, edge):
    from adstar.operators.calendar import time_dimension

    cal = time_dimension(spark)
    assert cal.count() == 2558
    first = cal.orderBy("timestamp").first()
    assert tuple(first) == (datetime(2020, 1, 1), 2020, 1, 1, 2)   # a Wednesday
    got = rows(reports.events_by_calendar(spark, edge), "year", "month", "weekday")
    assert got == [(2024, 1, 0, 1, 0, 0.0), (2024, 1, 1, 1, 2, 200.0), (2024, 1, 2, 5, 1, 20.0),
                   (2024, 2, 3, 2, 1, 50.0)]


def test_advertiser_rollups(spark, edge):
    got = {r[0]: r for r in rows(reports.advertiser_ctr(spark, edge))}
    assert set(got) == {1, 2}
    assert got[1][2:] == (2, 8, 4, 50.0, Decimal("13.00"))
    daily = rows(reports.advertiser_daily_summary(spark, edge), "advertiser_id", "day")
    assert daily[0] == (1, D(2024, 1, 29), 1, 0, 0.0, Decimal("2.50"))


def test_spend_pacing_running_total(spark, edge):
    got = [r for r in rows(reports.daily_spend_pacing(spark, edge), "campaign_id", "day") if r[0] == 1]
    assert [r[5] for r in got] == [Decimal("1.10"), Decimal("5.50"), Decimal("5.50")]
    assert [r[7] for r in got] == [False, True, True]


def test_extract_with_other_types_is_rejected(spark, tmp_path):
    from pyspark.sql import functions as F

    from adstar import schemas
    from adstar.sources.extracts import SchemaMismatchError, read_extract, read_source

    folder = str(tmp_path)
    write_tables(spark, folder)
    assert read_source(spark, folder, "ad_clicks").count() == 5
    # made-up extract whose created_at arrives as text instead of a timestamp
    text_path = f"{folder}/ad_clicks_text.parquet"
    (spark.read.parquet(f"{folder}/ad_clicks.parquet")
     .withColumn("created_at", F.col("created_at").cast("string")).write.parquet(text_path))
    with pytest.raises(SchemaMismatchError, match="created_at is string"):
        read_extract(spark, text_path, schemas.EVENT)
    # an extract rewritten after it was verified is checked again
    spark.read.parquet(text_path).write.mode("overwrite").parquet(f"{folder}/ad_clicks.parquet")
    with pytest.raises(SchemaMismatchError):
        read_source(spark, folder, "ad_clicks")


def test_calendar_with_hourly_steps(spark):
    from datetime import timedelta

    from adstar.operators.calendar import time_dimension

    hours = time_dimension(spark, datetime(2026, 12, 31, 22), datetime(2027, 1, 1, 2), timedelta(hours=1))
    assert [tuple(r) for r in hours.orderBy("timestamp").collect()] == [
        (datetime(2026, 12, 31, 22), 2026, 12, 31, 3), (datetime(2026, 12, 31, 23), 2026, 12, 31, 3),
        (datetime(2027, 1, 1, 0), 2027, 1, 1, 4), (datetime(2027, 1, 1, 1), 2027, 1, 1, 4),
        (datetime(2027, 1, 1, 2), 2027, 1, 1, 4)]
    with pytest.raises(ValueError):
        time_dimension(spark, step=timedelta(0))


def test_flight_pacing_only_for_usable_flights(spark, edge):
    got = rows(reports.flight_pacing(spark, edge), "campaign_id", "day")
    # campaign 1 flies on 2024-01-30 only; 2 has no flight and 3 a reversed one
    assert [(r[0], r[1], r[2], r[3], r[4], r[5]) for r in got] == [
        (1, D(2024, 1, 30), Decimal("1.10"), 27.500000000000004, 100.0, False),
        (1, D(2024, 1, 31), Decimal("5.50"), 137.5, 100.0, True),
        (1, D(2024, 2, 1), Decimal("5.50"), 137.5, 100.0, True)]
