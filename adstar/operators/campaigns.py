"""Campaign versions: current state, history, the dimension and new keys.

The campaign snapshot and the later incremental extract (``campaign_updates``)
share one schema. A campaign's versions are ordered by ``updated_at``; a NULL
``updated_at`` ranks below every time, and on equal times a row of the later
extract ranks above a snapshot row. Exact copies in the extract count once.

Picking the current version is a grouped ``max_by`` (a hash aggregate with
map-side partial aggregation), not a sort of every version. Campaign groups are
a handful of rows each, so the history window is bounded per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstar import schemas

SNAPSHOT, UPDATE = 0, 1
CAMPAIGN_COLUMNS = schemas.CAMPAIGN.fieldNames()


def versions(campaign: DataFrame, campaign_updates: DataFrame | None = None) -> DataFrame:
    """All distinct versions, tagged with their origin in ``source_rank``."""
    tagged = campaign.select(*CAMPAIGN_COLUMNS, F.lit(SNAPSHOT).alias("source_rank"))
    if campaign_updates is not None:
        later = (campaign_updates.dropDuplicates(["id", "updated_at"])
                 .select(*CAMPAIGN_COLUMNS, F.lit(UPDATE).alias("source_rank")))
        tagged = tagged.unionByName(later)
    return tagged


def version_order() -> Column:
    """Sort key of a version: known time above unknown, then time, then origin."""
    return F.struct(
        F.col("updated_at").isNotNull().cast("int").alias("has_time"),
        F.col("updated_at").alias("at"),
        F.col("source_rank").alias("origin"),
    )


def current_campaigns(campaign: DataFrame, campaign_updates: DataFrame | None = None) -> DataFrame:
    """One row per campaign id: its latest version, all nine columns unchanged."""
    latest = (versions(campaign, campaign_updates)
              .groupBy("id")
              .agg(F.max_by(F.struct(*CAMPAIGN_COLUMNS), version_order()).alias("v")))
    return latest.select(*[F.col(f"v.{c}").alias(c) for c in CAMPAIGN_COLUMNS])


def history(campaign: DataFrame, campaign_updates: DataFrame) -> DataFrame:
    """Version history: each distinct version with the time its successor took over.

    A row that both extracts hold unchanged is one version.

    ``valid_to`` is the next version's ``updated_at`` (NULL for the latest) and
    ``is_current`` marks the latest version of each id.
    """
    by_id = Window.partitionBy("id").orderBy(
        F.col("updated_at").asc_nulls_first(), F.col("source_rank").asc())
    ordered = (versions(campaign, campaign_updates)
               .groupBy(*CAMPAIGN_COLUMNS).agg(F.max("source_rank").alias("source_rank")))
    return (ordered
            .withColumn("valid_to", F.lead("updated_at").over(by_id))
            .withColumn("is_current", F.lead("source_rank").over(by_id).isNull())
            .select("id", "updated_at", "bid", "budget", "end_date", "valid_to", "is_current"))


def dimension(campaigns: DataFrame) -> DataFrame:
    """Project campaigns to the campaign dimension: id, bid and budget as decimals."""
    return campaigns.select(
        F.col("id").alias("campaign_id"),
        F.col("bid").cast(schemas.MONEY).alias("bid"),
        F.col("budget").cast(schemas.MONEY).alias("budget"),
    )


def missing_from(campaigns: DataFrame, dimension_table: DataFrame) -> DataFrame:
    """Campaigns (as dimension rows) whose id is not yet in ``dimension_table``."""
    return dimension(campaigns).join(
        dimension_table.select("campaign_id"), "campaign_id", "left_anti")


def drift(stored_dimension: DataFrame, current: DataFrame) -> DataFrame:
    """Stored dimension rows whose bid or budget differs from the current source."""
    now = dimension(current).select(
        "campaign_id", F.col("bid").alias("current_bid"), F.col("budget").alias("current_budget"))
    stored = stored_dimension.select(
        "campaign_id", F.col("bid").alias("stored_bid"), F.col("budget").alias("stored_budget"))
    joined = stored.join(now, "campaign_id", "inner")
    changed = (~F.col("stored_bid").eqNullSafe(F.col("current_bid"))
               | ~F.col("stored_budget").eqNullSafe(F.col("current_budget")))
    return joined.where(changed).select(
        "campaign_id", "stored_bid", "current_bid", "stored_budget", "current_budget")
