"""The warehouse: six Parquet tables in one folder, and the loads that fill them.

Two families of loads are provided.

*High-water-mark loads* keep the scheduled daily loads' rule: the next run reads
only events strictly after a cutoff derived from the stored target (for facts the
largest stored second plus one second, for rollups midnight after the latest
stored day). Rows inside that gap and backdated rows are never loaded, and a day
loaded while still open is never completed. A missing or empty target has no
cutoff. The cutoff is one scalar, passed to the scan as a literal so the Parquet
reader skips older row groups. It comes from the ledger, not from the stored rows.

*The lossless refresh* converges on a full load however the input is split: facts
keep the source event id and take only ids not yet stored in the months of the given
events; every day that new events touch is counted again from the facts, and the month
partition that holds it is replaced; the campaign dimension is overwritten with each
campaign's latest version. All loads store the source id, so they can take turns on one
warehouse. Rollups are written before facts, so a run interrupted between the two is
completed by the next run (the events are still new, so the same days are counted again).

Every write of facts or counts goes through :class:`Warehouse`, which keeps the ledger
(:mod:`adstar.sources.ledger`): the latest stored time, and the days whose counts another
load has left behind or ahead of the facts. A refresh counts those days again too.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar import schemas
from adstar.functions.columns import day_of, month_key, ntz_literal
from adstar.operators import campaigns as camp
from adstar.operators.calendar import time_dimension
from adstar.operators.events import campaign_keys, daily_counts, tasks_for, valid_events
from adstar.operators.facts import time_ordered_fact_rows
from adstar.session import checkpoint_dir, staged, table_path
from adstar.sources import tables
from adstar.sources.ledger import Ledger, Stored

FACTS = {"impressions": "fact_impressions", "clicks": "fact_clicks"}
ROLLUPS = {"impressions": "daily_impressions", "clicks": "daily_clicks"}
KINDS = {table: kind for tables_of in (FACTS, ROLLUPS) for kind, table in tables_of.items()}
#: A rollup month with more files than this is merged after an append.
MONTH_FILES = 8
ORDER_KEYS = {
    "time_dimension": ["timestamp"],
    "campaign_dimension": ["campaign_id"],
}


class Warehouse:
    """The star schema stored under one folder (local path or URI)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.ledger = Ledger(spark, folder)

    def path(self, table: str) -> str:
        return table_path(self.folder, table)

    def exists(self, table: str) -> bool:
        return tables.path_exists(self.spark, self.path(table))

    # -- creation and reading -------------------------------------------------
    def create_tables(self) -> list[str]:
        """Create every missing table empty; returns the names created."""
        created = []
        for name, schema in schemas.WAREHOUSE.items():
            if name in KINDS:
                schema = schemas.with_source_id(schema) if name in FACTS.values() else schema
                made = tables.create_table(self.spark, self.path(name), schemas.with_month_key(schema), partition_by=["yyyymm"])
            else:
                made = tables.create_table(self.spark, self.path(name), schema)
            if made:
                created.append(name)
        return created

    def list_tables(self) -> list[str]:
        return [name for name in schemas.WAREHOUSE if self.exists(name)]

    def fact_with_ids(self, table: str, months: list[int] | None = None) -> DataFrame:
        """A fact table with its ``source_id`` (NULL for rows loaded without one), or only its ``months``."""
        return tables.read_by_month(self.spark, self.path(table), schemas.with_source_id(schemas.WAREHOUSE[table]), months)

    def read(self, table: str, months: list[int] | None = None) -> DataFrame:
        """A stored table with its declared columns; ``months`` limits a fact or rollup."""
        schema = schemas.WAREHOUSE[table]
        if table in ROLLUPS.values():
            return tables.read_by_month(self.spark, self.path(table), schema, months)
        if table in FACTS.values():
            return self.fact_with_ids(table, months).select(*schema.fieldNames())
        return tables.read_table(self.spark, self.path(table), schema)

    def row_counts(self) -> DataFrame:
        """``table_name, row_count`` for the six warehouse tables."""
        rows = None
        for name in schemas.WAREHOUSE:
            counted = self.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count")
            rows = counted if rows is None else rows.unionByName(counted)
        return rows

    # -- writing ---------------------------------------------------------------
    def stored(self, kind: str) -> Stored:
        """What the ledger says about the ``kind`` tables, or what they say themselves if it can't tell."""
        known = self.ledger.read(kind)
        if known is None:
            known = Stored(latest_fact_time(self, FACTS[kind]), frozenset(unbalanced_days(self, kind)))
        return known

    def write_fact(self, rows: DataFrame, table: str, mode: str = "append", in_ranges: bool = False,
                   counted: set[date] = frozenset()) -> None:
        """Write fact rows by month in time order (``in_ranges``: they are dealt out by time already).

        Rows are conformed to the fact schema, with ``source_id`` when they carry one. The rollup
        has to count their days again, except those that it has ``counted`` with these rows.
        """
        schema, kind = schemas.WAREHOUSE[table], KINDS[table]
        before = self.stored(kind) if mode == "append" else Stored()
        self.ledger.begin(kind)
        rows = schemas.conform(rows, schemas.with_source_id(schema) if "source_id" in rows.columns else schema)
        latest, days = tables.write_fact(rows, self.path(table), mode, in_ranges)
        latest = max(filter(None, (before.latest, latest)), default=None)
        self.ledger.end(kind, Stored(latest, frozenset((before.due | days) - counted)))

    def write_rollup(self, rows: DataFrame, table: str, mode: str = "append", all_months: bool = False,
                     due: set[date] | None = None) -> None:
        """Write daily counts.

        ``due`` are the days whose counts may differ from the stored facts afterwards. Unless the
        caller knows them, all days written are added to those that were due before.
        """
        kind = KINDS[table]
        before = self.stored(kind)
        self.ledger.begin(kind)
        days = tables.write_rollup(schemas.conform(rows, schemas.WAREHOUSE[table]), self.path(table), mode, all_months)
        self.ledger.end(kind, Stored(before.latest, frozenset(before.due | days if due is None else due)))
        if mode == "append":
            self.merge_files(table, sorted({month_of(d) for d in days}))

    def merge_files(self, table: str, months: list[int], most: int = MONTH_FILES) -> list[int]:
        """Write the rollup months that have more than ``most`` files anew, in campaign and day order; returns them."""
        many = [m for m in months if tables.files_in(self.spark, tables.month_path(self.path(table), m)) > most]
        if many:
            with staged(self.read(table, many), f"{table}-merged") as rows:  # it can't be read while it is replaced
                tables.write_rollup(rows, self.path(table), "overwrite")
        return many

    def write_dimension(self, rows: DataFrame, mode: str = "append") -> None:
        tables.write_ordered(schemas.conform(rows, schemas.CAMPAIGN_DIMENSION), self.path("campaign_dimension"),
                             ORDER_KEYS["campaign_dimension"], mode)

    def register_views(self, prefix: str = "") -> list[str]:
        """Expose the six stored tables to Spark SQL as temporary views named after them."""
        names = []
        for table in schemas.WAREHOUSE:
            self.read(table).createOrReplaceTempView(prefix + table)
            names.append(prefix + table)
        return names

    def write_calendar(self, start: date | None = None, end: date | None = None) -> None:
        """(Re)write the calendar; overwriting keeps reruns from duplicating days."""
        kwargs = {k: v for k, v in (("start", start), ("end", end)) if v is not None}
        tables.write_ordered(time_dimension(self.spark, **kwargs), self.path("time_dimension"),
                             ORDER_KEYS["time_dimension"], "overwrite")


# -- cutoffs -------------------------------------------------------------------

def latest_fact_time(wh: Warehouse, table: str) -> datetime | None:
    """Largest time in a fact table, which lies in its latest month; None for a missing or empty table."""
    for month in reversed(tables.stored_months(wh.spark, wh.path(table))):
        latest = wh.read(table, [month]).agg(F.max("timestamp")).first()[0]
        if latest is not None:
            return latest
    return None


def fact_cutoff(wh: Warehouse, table: str) -> datetime | None:
    """Largest stored fact time plus one second; None for a missing or empty table.

    The ledger holds that time. Only after an interrupted load is it read from the table.
    """
    known = wh.ledger.read(KINDS[table])
    latest = known.latest if known else latest_fact_time(wh, table)
    return None if latest is None else latest + timedelta(seconds=1)


def rollup_cutoff(wh: Warehouse, table: str) -> datetime | None:
    """Midnight after the latest stored rollup day; None for a missing or empty table.

    The latest day lies in the latest month partition, so only that partition is
    read, however many months the rollup holds.
    """
    months = tables.stored_months(wh.spark, wh.path(table))
    latest = None
    for month in reversed(months):
        latest = wh.read(table, months=[month]).agg(F.max("created_at")).first()[0]
        if latest is not None:
            break
    return None if latest is None else datetime.combine(latest + timedelta(days=1), time())


def load_cutoffs(wh: Warehouse) -> DataFrame:
    """The next load's cutoff of each fact and rollup (NULL = load everything)."""
    rows = [(table, fact_cutoff(wh, table)) for table in FACTS.values()]
    rows += [(table, rollup_cutoff(wh, table)) for table in ROLLUPS.values()]
    frames = [wh.spark.range(1).select(
        F.lit(name).alias("target"),
        (ntz_literal(value) if value is not None else F.lit(None).cast("timestamp_ntz")).alias("cutoff"))
        for name, value in rows]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def after(events: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Events strictly after ``cutoff``; all events when there is none.

    Of a log kept by day (:func:`adstar.sources.tables.keep_by_day`) no earlier days are read.
    """
    if cutoff is None:
        return events
    if "day" in events.columns:
        events = events.where(F.col("day") >= F.lit(cutoff.date()))
    return events.where(F.col("created_at") > ntz_literal(cutoff))


# -- high-water-mark loads -----------------------------------------------------

def load_fact(wh: Warehouse, kind: str, events: DataFrame, campaigns: DataFrame) -> datetime | None:
    """Append the ``kind`` fact rows after the stored cutoff; returns the cutoff used."""
    table = FACTS[kind]
    cutoff = fact_cutoff(wh, table)
    rows, in_ranges = time_ordered_fact_rows(after(events, cutoff), campaigns, kind, keep_source_id=True)
    wh.write_fact(rows, table, in_ranges=in_ranges)
    return cutoff


def load_daily(wh: Warehouse, kind: str, events: DataFrame, campaigns: DataFrame) -> datetime | None:
    """Append per-campaign daily counts after the stored day cutoff; returns the cutoff."""
    table = ROLLUPS[kind]
    cutoff = rollup_cutoff(wh, table)
    counts = daily_counts(after(events, cutoff), campaign_keys(campaigns), schemas.COUNT_COLUMN[table])
    wh.write_rollup(counts, table)
    return cutoff


def load_campaign_dimension(wh: Warehouse, campaigns: DataFrame) -> None:
    """Insert campaigns whose id is not yet in the dimension; never update or delete."""
    wh.write_dimension(camp.missing_from(campaigns, wh.read("campaign_dimension")))


# -- full load -----------------------------------------------------------------

def rollup_from_fact(fact: DataFrame, count_column: str) -> DataFrame:
    """Daily counts per campaign from a fact table (one row per valid event)."""
    return (fact.groupBy("campaign_id", day_of("timestamp").alias("created_at"))
            .agg(F.count(F.lit(1)).alias(count_column)))


def full_load(wh: Warehouse, campaigns: DataFrame, impressions: DataFrame, clicks: DataFrame) -> None:
    """Load the whole star schema from the extracts, replacing what is stored.

    Facts are written first and each rollup is counted from its stored fact (two
    columns of it, with a map-side partial count), so rollups always sum to the
    fact counts and the events are shuffled only once.
    """
    wh.create_tables()
    wh.write_calendar()
    wh.write_dimension(camp.dimension(campaigns), mode="overwrite")
    for kind, events in (("impressions", impressions), ("clicks", clicks)):
        rows, in_ranges = time_ordered_fact_rows(events, campaigns, kind, keep_source_id=True)
        wh.write_fact(rows, FACTS[kind], mode="overwrite", in_ranges=in_ranges)
        rollup = ROLLUPS[kind]
        wh.write_rollup(rollup_from_fact(wh.read(FACTS[kind]), schemas.COUNT_COLUMN[rollup]),
                        rollup, mode="overwrite", all_months=True, due=set())


# -- lossless refresh ----------------------------------------------------------

def month_of(day: date) -> int:
    return day.year * 100 + day.month


def new_events(wh: Warehouse, kind: str, events: DataFrame, keys: DataFrame) -> DataFrame:
    """Valid events whose id the fact table does not hold yet.

    Copies of an event share its time, so only the months of the given events are searched.
    """
    months = sorted({month_of(d) for d in touched_days(events)})
    stored = wh.fact_with_ids(FACTS[kind], months).select(F.col("source_id").alias("id"))
    return valid_events(events, keys).join(stored, "id", "left_anti")


def touched_days(events: DataFrame, column: str = "created_at") -> set[date]:
    """The days of events (a calendar's worth at most)."""
    return {r["day"] for r in events.select(day_of(column).alias("day")).distinct().collect()} - {None}


def unbalanced_days(wh: Warehouse, kind: str) -> set[date]:
    """Days on which the stored rollup differs from the stored facts for some campaign."""
    fact, rollup = FACTS[kind], ROLLUPS[kind]
    if not (wh.exists(fact) or wh.exists(rollup)):
        return set()
    counts = wh.read(rollup).select("campaign_id", "created_at", (-F.col(schemas.COUNT_COLUMN[rollup])).alias("n"))
    rows = (rollup_from_fact(wh.read(fact), "n").unionByName(counts)
            .groupBy("campaign_id", "created_at").agg(F.sum("n").alias("n")).where("n <> 0"))
    return touched_days(rows)


def recount_days(wh: Warehouse, kind: str, days: set[date], arriving: DataFrame | None = None) -> list[int]:
    """Count ``days`` again from the stored facts and those about to be stored; returns the months replaced.

    A month partition is replaced as a whole. Its other days keep the counts that they have.
    """
    if not days:
        return []
    months, rollup, due = sorted({month_of(d) for d in days}), ROLLUPS[kind], wh.stored(kind).due
    facts = wh.read(FACTS[kind], months).select("campaign_id", "timestamp")
    if arriving is not None:
        facts = facts.unionByName(arriving.select("campaign_id", "timestamp"))
    start, end = (datetime.combine(d, time()) for d in (min(days), max(days) + timedelta(days=1)))
    facts = facts.where((F.col("timestamp") >= ntz_literal(start)) & (F.col("timestamp") < ntz_literal(end)))
    counts = rollup_from_fact(facts.where(day_of("timestamp").isin(sorted(days))), schemas.COUNT_COLUMN[rollup])
    others = wh.read(rollup, months).where(~F.col("created_at").isin(sorted(days)))
    with staged(others.unionByName(counts), f"{rollup}-months") as counted:  # it can't be read while it is replaced
        left = {month_of(d) for d in touched_days(counted)}
        wh.write_rollup(counted, rollup, mode="overwrite", due=due - days if arriving is None else due | days)
        for month in set(months) - left:  # no facts any more
            if tables.path_exists(wh.spark, tables.month_path(wh.path(rollup), month)):
                tables.write_table(tables.empty_frame(wh.spark, schemas.WAREHOUSE[rollup]), tables.month_path(wh.path(rollup), month))
    return months


def refresh(wh: Warehouse, campaigns: DataFrame, impressions: DataFrame, clicks: DataFrame) -> dict:
    """Lossless incremental refresh; returns the months rewritten per rollup.

    ``campaigns`` holds one current row per known campaign. The events may be the whole
    source or only what arrived since the last load: stored facts supply the rest of a
    month's counts.
    """
    wh.create_tables()
    checkpoint_dir(wh.spark)
    if wh.read("time_dimension").isEmpty():
        wh.write_calendar()
    keys = campaign_keys(campaigns)
    rewritten = {}
    for kind, events in (("impressions", impressions), ("clicks", clicks)):
        # The anti-join against stored ids is the costly step, so its result is staged
        # in the shared checkpoint folder; the rollup and the fact below both read it.
        rows, _ = time_ordered_fact_rows(new_events(wh, kind, events, keys), campaigns, kind, keep_source_id=True,
                                         tasks=tasks_for(events))
        with staged(rows, f"new-{kind}") as new:
            days = touched_days(new, "timestamp") | wh.stored(kind).due
            rewritten[ROLLUPS[kind]] = recount_days(wh, kind, days, new)
            wh.write_fact(new, FACTS[kind], counted=days)
    wh.write_dimension(camp.dimension(campaigns), mode="overwrite")
    return rewritten


def daily_balance(wh: Warehouse) -> DataFrame:
    """Per campaign and day, the counts in both rollups beside the numbers of stored facts, 0 when none."""
    columns = ["daily_impressions", "fact_impressions", "daily_clicks", "fact_clicks"]
    sides = []
    for kind in ("impressions", "clicks"):
        rollup, fact = ROLLUPS[kind], FACTS[kind]
        sides.append(wh.read(rollup).withColumnRenamed(schemas.COUNT_COLUMN[rollup], rollup))
        sides.append(rollup_from_fact(wh.read(fact), fact))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sides)
    return (rows.groupBy("campaign_id", F.col("created_at").alias("day"))
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in columns]))
