"""What loads may skip because the ledger knows it, and what happens when a load stops halfway.

Event rows are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from adstar import schemas
from adstar.plans.warehouse import Warehouse, fact_cutoff, full_load, load_daily, load_fact, refresh, unbalanced_days
from adstar.sources import tables

JANUARY, FEBRUARY = datetime(2024, 1, 10, 9), datetime(2024, 2, 3, 9)


@pytest.fixture
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"))


@pytest.fixture(scope="module")
def campaigns(spark):
    rows = [(i, "c", 1, 10, None, None, 1, None, None) for i in (1, 2)]
    columns = "id long, name string, bid int, budget int, start_date date, end_date date, advertiser_id long, updated_at timestamp_ntz, created_at timestamp_ntz"
    return schemas.conform(spark.createDataFrame(rows, columns), schemas.CAMPAIGN)


def events(spark, *rows):
    return spark.createDataFrame(rows, schemas.EVENT)


def spoil(wh, table, month):
    """Make a month unreadable, so that any read of it fails."""
    spoil_files(tables.month_path(wh.path(table), month))


def spoil_files(folder):
    files = list(Path(folder).glob("*.parquet"))
    assert files
    for file in files:
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
        file.write_bytes(b"unreadable")


def counts(wh, table="daily_impressions"):
    return {(r[0], r[1]): r[2] for r in wh.read(table).collect()}


def test_a_refresh_reads_only_the_months_of_its_events(spark, wh, campaigns):
    none = events(spark)
    full_load(wh, campaigns, events(spark, (1, 1, JANUARY), (2, 1, FEBRUARY), (3, 2, FEBRUARY + timedelta(days=1))), none)
    spoil(wh, "fact_impressions", 202401)
    spoil(wh, "daily_impressions", 202401)
    rewritten = refresh(wh, campaigns, events(spark, (2, 1, FEBRUARY), (4, 1, FEBRUARY)), none)
    assert rewritten == {"daily_impressions": [202402], "daily_clicks": []}
    assert {(r[0], r[1]): r[2] for r in wh.read("daily_impressions", [202402]).collect()} == {
        (1, FEBRUARY.date()): 2, (2, FEBRUARY.date() + timedelta(days=1)): 1}


def test_errors_that_cancel_out_in_a_month_are_found(spark, wh, campaigns):
    first, later = (1, 1, JANUARY), (2, 1, JANUARY + timedelta(hours=1))
    load_fact(wh, "clicks", events(spark, first, later), campaigns)
    wrong = spark.createDataFrame([(1, JANUARY.date(), 1), (2, JANUARY.date(), 1)], schemas.DAILY_CLICKS)
    wh.write_rollup(wrong, "daily_clicks")
    assert unbalanced_days(wh, "clicks") == {JANUARY.date()}
    refresh(wh, campaigns, events(spark), events(spark, (3, 1, FEBRUARY)))
    assert counts(wh, "daily_clicks") == {(1, JANUARY.date()): 2, (1, FEBRUARY.date()): 1}


def test_counts_without_facts_go_away(spark, wh, campaigns):
    load_daily(wh, "clicks", events(spark, (1, 1, JANUARY)), campaigns)
    refresh(wh, campaigns, events(spark), events(spark, (3, 1, FEBRUARY)))
    assert counts(wh, "daily_clicks") == {(1, FEBRUARY.date()): 1}


def test_a_cutoff_reads_no_facts(spark, wh, campaigns):
    load_fact(wh, "clicks", events(spark, (1, 1, JANUARY), (2, 1, FEBRUARY)), campaigns)
    for month in (202401, 202402):
        spoil(wh, "fact_clicks", month)
    assert fact_cutoff(wh, "fact_clicks") == FEBRUARY + timedelta(seconds=1)
    load_fact(wh, "clicks", events(spark, (2, 1, FEBRUARY)), campaigns)
    assert fact_cutoff(wh, "fact_clicks") == FEBRUARY + timedelta(seconds=1)


def test_a_daily_load_reads_only_new_days_of_a_log_kept_by_day(spark, wh, campaigns, tmp_path):
    rows = events(spark, (1, 1, JANUARY), (2, 1, FEBRUARY), (2, 1, FEBRUARY), (3, 2, None))
    log = tables.keep_by_day(rows, str(tmp_path / "log"))
    assert sorted(log.drop("day").collect(), key=str) == sorted(rows.collect(), key=str)
    load_daily(wh, "clicks", log.where(f"day = DATE '{JANUARY.date()}'"), campaigns)
    spoil_files(tmp_path / "log" / f"day={JANUARY.date()}")
    load_daily(wh, "clicks", log, campaigns)
    assert counts(wh, "daily_clicks") == {(1, JANUARY.date()): 1, (1, FEBRUARY.date()): 1}


@pytest.mark.parametrize("stored", [False, True])
def test_a_load_that_stops_halfway_leaves_the_right_cutoff(spark, wh, campaigns, monkeypatch, stored):
    load_fact(wh, "clicks", events(spark, (1, 1, JANUARY)), campaigns)
    write = tables.write_fact

    def stops(*args, **kwargs):
        if stored:
            write(*args, **kwargs)
        raise RuntimeError("the load stops here")

    monkeypatch.setattr(tables, "write_fact", stops)
    both = events(spark, (1, 1, JANUARY), (2, 1, FEBRUARY))
    with pytest.raises(RuntimeError):
        load_fact(wh, "clicks", both, campaigns)
    monkeypatch.undo()
    assert fact_cutoff(wh, "fact_clicks") == (FEBRUARY if stored else JANUARY) + timedelta(seconds=1)
    load_fact(wh, "clicks", both, campaigns)
    assert wh.read("fact_clicks").count() == 2
    refresh(wh, campaigns, events(spark), events(spark))
    assert counts(wh, "daily_clicks") == {(1, JANUARY.date()): 1, (1, FEBRUARY.date()): 1}


def test_daily_loads_leave_few_files_in_order(spark, wh, campaigns):
    log = events(spark, *[(k, 1 + k % 2, datetime(2024, 1, 1, 12) + timedelta(days=k // 3)) for k in range(60)])
    for day in range(1, 21):
        load_daily(wh, "clicks", log.where(f"created_at < TIMESTAMP_NTZ '2024-01-{day + 1:02} 00:00:00'"), campaigns)
    path = tables.month_path(wh.path("daily_clicks"), 202401)
    assert tables.files_in(spark, path) <= 9
    assert sum(counts(wh, "daily_clicks").values()) == 60 and wh.read("daily_clicks").count() == 40
    wh.merge_files("daily_clicks", [202401], most=1)
    rows = [tuple(r)[:2] for f in sorted(Path(path).glob("*.parquet")) for r in spark.read.parquet(str(f)).collect()]
    assert rows == sorted(rows) and len(rows) == 40
    assert wh.stored("clicks").due == {date(2024, 1, d) for d in range(1, 21)}
