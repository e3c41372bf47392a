"""A small hand-written set of source tables reaching the semantic corner cases.

All names, ids and times are made up for the tests. ``batch`` says which of two
loads first sees an event; the tests split on it themselves.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from adstar import schemas

T0 = datetime(2024, 1, 1)

ADVERTISERS = [(1, "Advertiser A", None, T0), (2, "Advertiser B", None, T0)]

CAMPAIGNS = [
    # id, name, bid, budget, start, end, advertiser, updated_at, created_at
    (1, "Campaign_1_1", Decimal("1.10"), Decimal("4.00"), date(2024, 1, 30), date(2024, 1, 30), 1, None, T0),
    (2, "Campaign_1_2", Decimal("2.50"), Decimal("100.00"), None, None, 1, None, T0),
    (3, "Campaign_2_1", Decimal("0.50"), Decimal("0.00"), date(2024, 2, 5), date(2024, 1, 1), 2, None, T0),
    (4, "Campaign_2_2", Decimal("5.00"), Decimal("50.00"), None, None, 2, None, T0),
    (5, "Campaign_none", Decimal("1.00"), Decimal("50.00"), None, None, None, None, T0),
]

# Later extract: a new bid for campaign 1, an exact copy of that row, an older
# version of campaign 2 (older than the snapshot? the snapshot has no time, so it
# ranks above it), and a campaign 6 the snapshot lacks, in two versions.
UPDATES = [
    (1, "Campaign_1_1", Decimal("1.20"), Decimal("4.00"), None, None, 1, datetime(2024, 1, 31, 12), T0),
    (1, "Campaign_1_1", Decimal("1.20"), Decimal("4.00"), None, None, 1, datetime(2024, 1, 31, 12), T0),
    (2, "Campaign_1_2", Decimal("3.00"), Decimal("90.00"), None, None, 1, datetime(2024, 1, 2), T0),
    (6, "Campaign_new", Decimal("2.00"), Decimal("20.00"), None, None, 2, datetime(2024, 1, 30), datetime(2024, 1, 29)),
    (6, "Campaign_new", Decimal("2.20"), Decimal("25.00"), None, None, 2, datetime(2024, 2, 1), datetime(2024, 1, 29)),
]

IMPRESSIONS = [
    # id, campaign_id, created_at, batch
    (1, 1, datetime(2024, 1, 30, 9, 0, 0), 1),
    (2, 1, datetime(2024, 1, 31, 8, 0, 0), 1),
    (2, 1, datetime(2024, 1, 31, 8, 0, 0), 2),          # redelivered copy
    (3, 1, datetime(2024, 1, 31, 10, 0, 0, 200000), 1),  # sets both cutoffs
    (4, 2, datetime(2024, 1, 31, 9, 0, 0), 1),
    (5, None, datetime(2024, 1, 31, 9, 30, 0), 1),       # no campaign
    (6, 2, None, 1),                                     # no time
    (7, 1, datetime(2024, 1, 31, 10, 0, 0, 900000), 2),  # inside the one-second gap
    (8, 1, datetime(2024, 1, 31, 23, 59, 30), 2),        # day already loaded
    (9, 2, datetime(2024, 2, 1, 0, 0, 0), 2),            # exactly midnight
    (10, 3, datetime(2024, 2, 1, 12, 0, 0), 2),          # new month
    (11, 2, datetime(2024, 1, 29, 12, 0, 0), 2),         # backdated
    (12, 99, datetime(2024, 1, 30, 12, 0, 0), 1),        # unknown campaign
    (13, 6, datetime(2024, 2, 1, 13, 0, 0), 2),          # campaign only in the later extract
]

CLICKS = [
    (1, 1, datetime(2024, 1, 30, 9, 0, 30), 1),
    (2, 1, datetime(2024, 1, 30, 9, 1, 0), 1),           # CTR above 100%
    (3, 1, datetime(2024, 1, 31, 8, 0, 45), 1),
    (3, 1, datetime(2024, 1, 31, 8, 0, 45), 2),          # redelivered copy
    (4, 1, datetime(2024, 2, 1, 0, 0, 20), 2),           # day without impressions
]


def write_tables(spark, folder: str, batch: int | None = None) -> str:
    """Write the five source tables to ``folder``; ``batch=1`` keeps only the first batch."""
    def events(rows):
        kept = [r[:3] for r in rows if batch is None or r[3] <= batch]
        return spark.createDataFrame(kept, schemas.EVENT)

    spark.createDataFrame(ADVERTISERS, schemas.ADVERTISER).write.parquet(f"{folder}/advertiser.parquet")
    spark.createDataFrame(CAMPAIGNS, schemas.CAMPAIGN).write.parquet(f"{folder}/campaign.parquet")
    spark.createDataFrame(UPDATES, schemas.CAMPAIGN).write.parquet(f"{folder}/campaign_updates.parquet")
    events(IMPRESSIONS).write.parquet(f"{folder}/ad_impressions.parquet")
    events(CLICKS).write.parquet(f"{folder}/ad_clicks.parquet")
    return folder
