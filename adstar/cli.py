"""Command line for the statistics report and the warehouse loads.

    python -m adstar.cli stats SOURCE_DIR
    python -m adstar.cli load SOURCE_DIR WAREHOUSE_DIR           # high-water-mark loads
    python -m adstar.cli refresh SOURCE_DIR WAREHOUSE_DIR        # lossless refresh
    python -m adstar.cli reset SOURCE_DIR --confirm              # empty the source tables

Errors end the command with a non-zero exit status.
"""

from __future__ import annotations

import argparse
import sys

from adstar.operators import campaigns as camp
from adstar.operators import events as ev
from adstar.operators import kpis
from adstar.plans import admin
from adstar.plans.warehouse import Warehouse, load_campaign_dimension, load_daily, load_fact, refresh
from adstar.session import build_session
from adstar.sources.extracts import extract_path, read_sources


def print_rows(df) -> None:
    """Print all rows in full, separated by tabs; the driver holds one partition at a time."""
    print("\t".join(df.columns))
    for row in df.toLocalIterator():
        print("\t".join("" if value is None else str(value) for value in row))


def stats(spark, source_dir: str) -> None:
    s = read_sources(spark, source_dir)
    print_rows(kpis.stats_summary(s.advertiser, s.campaign, s.impressions, s.clicks))
    per_campaign = kpis.campaign_stats(
        s.campaign, s.advertiser,
        ev.campaign_counts(s.impressions, "impressions", require_time=False),
        ev.campaign_counts(s.clicks, "clicks", require_time=False))
    print_rows(per_campaign)


def load(spark, source_dir: str, warehouse_dir: str) -> None:
    s = read_sources(spark, source_dir)
    wh = Warehouse(spark, warehouse_dir)
    wh.create_tables()
    if wh.read("time_dimension").isEmpty():
        wh.write_calendar()
    current = camp.current_campaigns(s.campaign, s.campaign_updates)
    load_campaign_dimension(wh, current)
    for kind, events in (("impressions", s.impressions), ("clicks", s.clicks)):
        load_fact(wh, kind, events, current)
        load_daily(wh, kind, events, current)
    wh.row_counts().show()


def refresh_all(spark, source_dir: str, warehouse_dir: str) -> None:
    s = read_sources(spark, source_dir)
    wh = Warehouse(spark, warehouse_dir)
    months = refresh(wh, camp.current_campaigns(s.campaign, s.campaign_updates), s.impressions, s.clicks)
    print(f"rewritten months: {months}")
    wh.row_counts().show()


def reset(spark, source_dir: str, confirm: bool) -> None:
    paths = {name: extract_path(source_dir, name) for name in admin.RESET_ORDER}
    admin.reset_tables(spark, paths, confirm, strict=True).show()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adstar", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("stats", "load", "refresh", "reset"):
        p = sub.add_parser(name)
        p.add_argument("source_dir")
        if name in ("load", "refresh"):
            p.add_argument("warehouse_dir")
        if name == "reset":
            p.add_argument("--confirm", action="store_true")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "stats":
        stats(spark, args.source_dir)
    elif args.command == "load":
        load(spark, args.source_dir, args.warehouse_dir)
    elif args.command == "refresh":
        refresh_all(spark, args.source_dir, args.warehouse_dir)
    else:
        reset(spark, args.source_dir, args.confirm)
    return 0


if __name__ == "__main__":
    sys.exit(main())
