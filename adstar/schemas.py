"""Declared schemas of the source extracts and of the warehouse tables.

Sources mirror the operational database: money is DECIMAL(10,2), times are naive
wall-clock TIMESTAMP_NTZ with microseconds, ids are 64-bit. Warehouse tables follow
the star schema: facts carry the time to the second, rollups the calendar date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)

# Longest name the source database accepts (VARCHAR(255)).
MAX_NAME_LENGTH = 255


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ADVERTISER = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("updated_at", TimestampNTZType()),
    ("created_at", TimestampNTZType()),
)

CAMPAIGN = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("bid", MONEY),
    ("budget", MONEY),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("advertiser_id", LongType()),
    ("updated_at", TimestampNTZType()),
    ("created_at", TimestampNTZType()),
)

EVENT = _struct(
    ("id", LongType()),
    ("campaign_id", LongType()),
    ("created_at", TimestampNTZType()),
)

# Source extracts by table name. Impressions and clicks share one event schema and
# campaign_updates is a later extract of campaign.
SOURCES: dict[str, StructType] = {
    "advertiser": ADVERTISER,
    "campaign": CAMPAIGN,
    "campaign_updates": CAMPAIGN,
    "ad_impressions": EVENT,
    "ad_clicks": EVENT,
}

TIME_DIMENSION = _struct(
    ("timestamp", TimestampNTZType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("day", IntegerType()),
    ("weekday", IntegerType()),
)

CAMPAIGN_DIMENSION = _struct(
    ("campaign_id", LongType()),
    ("bid", MONEY),
    ("budget", MONEY),
)

FACT_IMPRESSIONS = _struct(
    ("advertiser_id", LongType()),
    ("campaign_id", LongType()),
    ("timestamp", TimestampNTZType()),
    ("bid", MONEY),
    ("budget", MONEY),
)

FACT_CLICKS = _struct(
    ("advertiser_id", LongType()),
    ("campaign_id", LongType()),
    ("timestamp", TimestampNTZType()),
)

DAILY_IMPRESSIONS = _struct(
    ("campaign_id", LongType()),
    ("created_at", DateType()),
    ("count_of_impressions", LongType()),
)

DAILY_CLICKS = _struct(
    ("campaign_id", LongType()),
    ("created_at", DateType()),
    ("count_of_clicks", LongType()),
)

WAREHOUSE: dict[str, StructType] = {
    "time_dimension": TIME_DIMENSION,
    "campaign_dimension": CAMPAIGN_DIMENSION,
    "fact_impressions": FACT_IMPRESSIONS,
    "fact_clicks": FACT_CLICKS,
    "daily_impressions": DAILY_IMPRESSIONS,
    "daily_clicks": DAILY_CLICKS,
}

# Rollup count column by rollup table name.
COUNT_COLUMN = {
    "daily_impressions": "count_of_impressions",
    "daily_clicks": "count_of_clicks",
}


def with_source_id(schema: StructType) -> StructType:
    """Fact schema extended with the source event id, used by lossless loads."""
    return StructType([StructField("source_id", LongType(), True), *schema.fields])


def with_month_key(schema: StructType) -> StructType:
    """Rollup schema extended with its storage partition column ``yyyymm``."""
    return StructType([*schema.fields, StructField("yyyymm", IntegerType(), True)])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` reduced to ``schema``'s columns, in its order and cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
