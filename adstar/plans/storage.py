"""Jobs that write warehouse or staging tables and report on what was stored.

Each run writes under a fresh folder inside the shared checkpoint folder
(``spark.checkpoint.dir``), so executors on any machine can read what was
written and a lost executor only repeats its own tasks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adstar import schemas
from adstar.functions.columns import ntz_literal
from adstar.operators import quality
from adstar.operators.events import campaign_keys, daily_counts
from adstar.plans import admin
from adstar.plans.common import inputs
from adstar.plans.warehouse import ROLLUPS, Warehouse, full_load
from adstar.session import job_folder, table_path
from adstar.sources import tables
from adstar.sources.extracts import extract_path, read_extract


def _loaded(spark: SparkSession, source_dir: str, job: str) -> Warehouse:
    s = inputs(spark, source_dir).sources
    wh = Warehouse(spark, job_folder(spark, job))
    full_load(wh, s.campaign, s.impressions, s.clicks)
    return wh


def warehouse_initial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """First full load of the star schema into empty tables; stored row counts."""
    wh = _loaded(spark, source_dir, "warehouse_initial_load")
    return wh.row_counts()


def _stored_rollup(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    """Store one rollup, without the other tables, and read it back."""
    s = inputs(spark, source_dir).sources
    rollup = ROLLUPS[kind]
    wh = Warehouse(spark, job_folder(spark, f"{rollup}_report"))
    counts = daily_counts(getattr(s, kind), campaign_keys(s.campaign), schemas.COUNT_COLUMN[rollup])
    wh.write_rollup(counts, rollup)
    return wh.read(rollup)


def daily_impressions_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The impression rollup as a full load stores it, read back without ``yyyymm``."""
    return _stored_rollup(spark, source_dir, "impressions")


def daily_clicks_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The click rollup as a full load stores it, read back without ``yyyymm``."""
    return _stored_rollup(spark, source_dir, "clicks")


def partition_summary(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """What each month partition of both stored rollups holds."""
    frames = []
    for rollup, count in schemas.COUNT_COLUMN.items():
        stored = tables.read_table(spark, wh.path(rollup),
                                   schemas.with_month_key(schemas.WAREHOUSE[rollup]))
        frames.append(stored.groupBy("yyyymm").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(count).alias("events"),
            F.count_distinct("campaign_id").alias("campaigns"),
            F.min("created_at").alias("first_day"),
            F.max("created_at").alias("last_day"),
        ).select(F.lit(rollup).alias("rollup"), "yyyymm", "rows", "events", "campaigns",
                 "first_day", "last_day"))
    return frames[0].unionByName(frames[1])


def monthly_partitioned_rollups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store both rollups by month, then summarise each stored month partition."""
    s = inputs(spark, source_dir).sources
    wh = Warehouse(spark, job_folder(spark, "monthly_partitioned_rollups"))
    keys = campaign_keys(s.campaign)
    wh.write_rollup(daily_counts(s.impressions, keys, "count_of_impressions"), "daily_impressions", "overwrite")
    wh.write_rollup(daily_counts(s.clicks, keys, "count_of_clicks"), "daily_clicks", "overwrite")
    return partition_summary(spark, wh)


def source_table_scan(spark: SparkSession, source_dir: str, table: str = "ad_impressions",
                      created_after: datetime | None = None) -> DataFrame:
    """The source table exactly as held: every row, copies and NULLs included.

    Read with the declared schema; times stay naive with microseconds. An optional
    lower time bound is pushed into the scan. (``adstar.sources.jdbc`` reads the
    same table from the operational database in parallel id ranges.)
    """
    rows = read_extract(spark, extract_path(source_dir, table), schemas.SOURCES[table], table)
    if created_after is not None:
        rows = rows.where(F.col("created_at") > ntz_literal(created_after))
    return rows


REASONS = ("repeated_id", "null_required", "name_too_long", "unknown_campaign", "unknown_advertiser")


def validate_extracts(spark: SparkSession, folder: str, advertiser: DataFrame, campaign: DataFrame,
                      impressions: DataFrame, clicks: DataFrame) -> None:
    """Write ``staging/<table>``, ``quarantine`` and ``violations`` under ``folder``.

    Staging has one row per id, without ids that break a constraint other than being repeated.
    ``violations`` has the number of ids per table and reason, counted while they are written.
    Each extract is grouped by id once, into ``checked/<table>``, which the other tables come from.
    """
    extracts = {"advertiser": (advertiser,), "campaign": (campaign, advertiser, "advertiser_id"),
                "ad_impressions": (impressions, campaign, "campaign_id"), "ad_clicks": (clicks, campaign, "campaign_id")}
    counts = []
    for name, extract in extracts.items():
        seen = Observation(name)
        path = table_path(folder, f"checked/{name}")
        tables.write_table(quality.checked_ids(*extract).observe(
            seen, *[F.count_if(F.array_contains("reasons", reason)).alias(reason) for reason in REASONS]), path)
        counts += [(name, reason, seen.get[reason]) for reason in REASONS if seen.get[reason]]
        checked = spark.read.parquet(path)
        tables.write_table(quality.accepted(checked), table_path(folder, f"staging/{name}"))
        tables.write_table(quality.quarantined(checked, name), table_path(folder, "quarantine"), "append")
    tables.write_table(spark.createDataFrame(counts, "table_name string, reason string, ids long"), table_path(folder, "violations"))


def source_extract_validated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the extracts with one row per id and return the quarantine of ids that break a constraint."""
    s = inputs(spark, source_dir).sources
    folder = job_folder(spark, "source_extract_validated")
    validate_extracts(spark, folder, s.advertiser, s.campaign, s.impressions, s.clicks)
    return spark.read.parquet(table_path(folder, "quarantine"))


def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of primary-key, foreign-key, not-null and length violations."""
    s = inputs(spark, source_dir).sources
    return quality.constraint_violations(s.advertiser, s.campaign, s.impressions, s.clicks)


def duplicate_event_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event ids delivered more than once, per log."""
    s = inputs(spark, source_dir).sources
    return (quality.duplicate_events(s.impressions, "ad_impressions")
            .unionByName(quality.duplicate_events(s.clicks, "ad_clicks")))


def orphan_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events dropped by the loads, per log, reason and day."""
    s = inputs(spark, source_dir).sources
    keys = campaign_keys(s.campaign)
    return (quality.orphan_events(s.impressions, keys, "ad_impressions")
            .unionByName(quality.orphan_events(s.clicks, keys, "ad_clicks")))


def source_tables_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the four source tables and fill them under their constraints; rows stored and rejected."""
    s = inputs(spark, source_dir).sources
    extracts = {"advertiser": s.advertiser, "campaign": s.campaign, "impressions": s.impressions, "clicks": s.clicks}
    return admin.load_source_tables(spark, job_folder(spark, "source_tables_load"), extracts)
