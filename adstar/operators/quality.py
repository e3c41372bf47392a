"""Source constraint checks that Parquet files do not enforce.

The operational database rejects repeated primary keys, dangling foreign keys,
NULLs in required columns and names over 255 characters. Plain files accept all
of them, so these operators count or list such rows.

Foreign keys are checked on pre-aggregated rows: events are first counted per
referenced campaign (a partial aggregate), and only those per-campaign rows are
anti-joined with the parent ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstar.functions.columns import day_of, ntz_literal
from adstar.operators.events import bounded_broadcast
from adstar.schemas import MAX_NAME_LENGTH


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _rule(table_name: str, rule: str, count: DataFrame) -> DataFrame:
    """Tag a one-row ``violations`` frame with its table and rule."""
    return count.select(F.lit(table_name).alias("table_name"), F.lit(rule).alias("rule"),
                        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))


def primary_key_violations(table: DataFrame) -> DataFrame:
    """Rows minus distinct ids, as one row with ``violations``."""
    per_id = table.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(F.sum(F.col("n") - 1).alias("violations"))


def foreign_key_violations(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Rows whose non-NULL ``column`` is not an id of ``parent``."""
    per_key = (child.where(F.col(column).isNotNull())
               .groupBy(column).agg(F.count(F.lit(1)).alias("n")))
    return _without_parent(per_key, column, parent).agg(F.sum("n").alias("violations"))


def _without_parent(rows: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Aggregated ``rows`` whose ``column`` is not an id of ``parent``.

    Written as an outer join and a NULL test: the optimizer would push an anti
    join below the aggregate and run it on the raw rows.
    """
    parents = (parent.where(F.col("id").isNotNull()).select(F.col("id").alias(column)).distinct()
               .withColumn("_has_parent", F.lit(True)))
    return rows.join(parents, column, "left").where(F.col("_has_parent").isNull()).drop("_has_parent")


def count_rows(table: DataFrame, condition) -> DataFrame:
    return table.agg(F.count_if(condition).alias("violations"))


def name_too_long():
    return F.char_length("name") > MAX_NAME_LENGTH


def accepted_values(table: DataFrame) -> Column:
    """Whether a row has the values that its source table requires, and a name of legal length."""
    required = [F.col(c).isNotNull() for c in ("id", "name", "bid", "budget") if c in table.columns]
    if "name" in table.columns:
        required.append(F.coalesce(~name_too_long(), F.lit(False)))
    return reduce(Column.__and__, required)


def constraint_violations(advertiser: DataFrame, campaign: DataFrame,
                          impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Eleven rows: violations per table and rule, zeros included."""
    required_campaign = (F.col("id").isNull() | F.col("name").isNull()
                         | F.col("bid").isNull() | F.col("budget").isNull())
    return _union([
        _rule("advertiser", "primary_key", primary_key_violations(advertiser)),
        _rule("advertiser", "not_null", count_rows(advertiser, F.col("id").isNull() | F.col("name").isNull())),
        _rule("advertiser", "length", count_rows(advertiser, name_too_long())),
        _rule("campaign", "primary_key", primary_key_violations(campaign)),
        _rule("campaign", "foreign_key", foreign_key_violations(campaign, "advertiser_id", advertiser)),
        _rule("campaign", "not_null", count_rows(campaign, required_campaign)),
        _rule("campaign", "length", count_rows(campaign, name_too_long())),
        _rule("ad_impressions", "primary_key", primary_key_violations(impressions)),
        _rule("ad_impressions", "foreign_key", foreign_key_violations(impressions, "campaign_id", campaign)),
        _rule("ad_clicks", "primary_key", primary_key_violations(clicks)),
        _rule("ad_clicks", "foreign_key", foreign_key_violations(clicks, "campaign_id", campaign)),
    ])


def duplicate_events(events: DataFrame, table_name: str) -> DataFrame:
    """Event ids delivered more than once, with the number of copies and their values."""
    return (events.groupBy("id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.first("campaign_id", ignorenulls=True).alias("campaign_id"),
                 F.first("created_at", ignorenulls=True).alias("created_at"))
            .where(F.col("copies") > 1)
            .select(F.lit(table_name).alias("table_name"), "id", "copies", "campaign_id", "created_at"))


def checked_ids(table: DataFrame, parent: DataFrame | None = None, reference: str | None = None) -> DataFrame:
    """One row of ``table`` for each id, with ``reasons``: the source constraints that any row of the id breaks.

    Reasons are repeated_id, null_required and name_too_long where the columns exist, and
    unknown_campaign or unknown_advertiser for a ``reference`` column that holds no id of
    ``parent``. NULL references are legal. The table is grouped by id once.
    """
    broken = {}
    if "name" in table.columns:
        required = [F.col(c).isNull() for c in ("name", "bid", "budget") if c in table.columns]
        broken = {"null_required": reduce(Column.__or__, required), "name_too_long": name_too_long()}
    rows = table
    if parent is not None:
        ids, _ = bounded_broadcast(parent.where(F.col("id").isNotNull()).select(F.col("id").alias(reference)).distinct()
                                   .withColumn("_known", F.lit(True)))
        rows = table.join(ids, reference, "left")
        broken[f"unknown_{reference.removesuffix('_id')}"] = F.col(reference).isNotNull() & F.col("_known").isNull()
    others = [c for c in table.columns if c != "id"]
    one = rows.groupBy("id").agg(*[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("_copies"),
                                 *[F.max(condition).alias(f"_{reason}") for reason, condition in broken.items()])
    reasons = F.array_compact(F.array(F.when(F.col("_copies") > 1, "repeated_id"),
                                      *[F.when(F.col(f"_{reason}"), reason) for reason in broken]))
    return one.select(*table.columns, reasons.alias("reasons"))


def quarantined(checked: DataFrame, table_name: str) -> DataFrame:
    """``table_name, id, reason`` for each constraint that an id breaks."""
    return checked.select(F.lit(table_name).alias("table_name"), "id", F.explode("reasons").alias("reason"))


def accepted(checked: DataFrame) -> DataFrame:
    """Rows that break no constraint, or were only repeated."""
    return checked.where(F.size(F.array_except("reasons", F.array(F.lit("repeated_id")))) == 0).drop("reasons")


def orphan_events(events: DataFrame, campaign_keys: DataFrame, table_name: str) -> DataFrame:
    """Events the loads drop, per reason and day, as distinct ids.

    First matching reason wins: null_time, null_campaign, unknown_campaign. Valid
    events are left out before any id is shuffled for its distinct count.
    """
    keys, _ = bounded_broadcast(campaign_keys.withColumn("is_known", F.lit(True)))
    reason = (F.when(F.col("created_at").isNull(), "null_time")
              .when(F.col("campaign_id").isNull(), "null_campaign")
              .when(F.col("is_known").isNull(), "unknown_campaign"))
    return (events.join(keys, "campaign_id", "left")
            .withColumn("reason", reason).where(F.col("reason").isNotNull())
            .groupBy("reason", day_of("created_at").alias("day")).agg(F.count_distinct("id").alias("events"))
            .select(F.lit(table_name).alias("table_name"), "reason", "day", "events"))


def rollup_differences(source: DataFrame, loaded: DataFrame, count_column: str) -> DataFrame:
    """Campaign days whose loaded count differs from the source count.

    Returns ``campaign_id, created_at, source_count, loaded_count, missing`` with 0
    for a side that has no row.
    """
    src = source.select("campaign_id", "created_at", F.col(count_column).alias("source_count"),
                        F.lit(0).cast("bigint").alias("loaded_count"))
    got = loaded.select("campaign_id", "created_at", F.lit(0).cast("bigint").alias("source_count"),
                        F.col(count_column).alias("loaded_count"))
    both = (src.unionByName(got).groupBy("campaign_id", "created_at")
            .agg(F.sum("source_count").alias("source_count"), F.sum("loaded_count").alias("loaded_count")))
    return (both.where(F.col("source_count") != F.col("loaded_count"))
            .withColumn("missing", F.col("source_count") - F.col("loaded_count")))


def events_never_loaded(valid: DataFrame, loaded_ids: DataFrame, next_cutoff) -> DataFrame:
    """Valid events a high-water-mark load never stores.

    ``valid`` holds distinct valid events; ``loaded_ids`` the ids stored by earlier
    runs. An event not stored yet and not strictly after ``next_cutoff`` will never
    be loaded by the next run either.
    """
    missed = valid.join(loaded_ids.select("id"), "id", "left_anti")
    if next_cutoff is None:
        return missed.where(F.lit(False))
    return missed.where(F.col("created_at") <= ntz_literal(next_cutoff))
