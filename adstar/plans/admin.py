"""Administrative operations on source tables stored as Parquet.

* ``reset_tables`` empties tables children-first after explicit confirmation and
  keeps their schemas. Parquet has no ``DELETE``; emptying is an overwrite with
  no rows.
* ``append_keyed`` gives new rows serial ids after the current maximum and a
  default creation time, then appends them to the table.
* ``load_source_tables`` creates the source tables and fills them, parents first, with
  the rows that their keys and constraints allow.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar import schemas
from adstar.operators.events import bounded_broadcast
from adstar.operators.keys import assign_keys, max_id
from adstar.operators.quality import accepted_values
from adstar.session import stage, table_path
from adstar.sources import tables

# Order in which source tables are emptied: event logs before the campaigns they
# reference, campaigns before advertisers.
RESET_ORDER = ["ad_clicks", "ad_impressions", "campaign", "advertiser"]

# Source tables in the order in which they are filled: schema, and the column that refers to a parent.
SOURCE_TABLES = {
    "advertiser": (schemas.ADVERTISER, None, None),
    "campaign": (schemas.CAMPAIGN, "advertiser_id", "advertiser"),
    "impressions": (schemas.EVENT, "campaign_id", "campaign"),
    "clicks": (schemas.EVENT, "campaign_id", "campaign"),
}


class ConfirmationRequired(RuntimeError):
    """Raised when tables would be emptied without explicit confirmation."""


def table_row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """``table_name, row_count`` of stored tables, in ``RESET_ORDER`` where named."""
    frames = [spark.read.schema(schemas.SOURCES[name]).parquet(path)
              .agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name, path in paths.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def reset_tables(spark: SparkSession, paths: dict[str, str], confirm: bool,
                 strict: bool = False) -> DataFrame:
    """Empty the source tables at ``paths`` (children first) when ``confirm`` is true.

    Without confirmation nothing changes (``strict=True`` raises instead) and the
    current counts are returned.
    """
    if not confirm:
        if strict:
            raise ConfirmationRequired("reset_tables needs confirm=True")
        return table_row_counts(spark, paths)
    for name in [t for t in RESET_ORDER if t in paths] + [t for t in paths if t not in RESET_ORDER]:
        tables.empty_frame(spark, schemas.SOURCES[name]).write.mode("overwrite").parquet(paths[name])
    return table_row_counts(spark, paths)


def append_keyed(spark: SparkSession, table_path: str, new_rows: DataFrame,
                 order_by: list[str | Column], now: datetime) -> DataFrame:
    """Key ``new_rows`` after the table's maximum id, append them, return the keyed rows.

    ``new_rows`` carries the table's columns except ``id``; a NULL ``created_at``
    takes ``now``.
    """
    current = spark.read.schema(schemas.CAMPAIGN).parquet(table_path)
    keyed = assign_keys(new_rows, max_id(current), order_by, now)
    keyed = stage(keyed.select(*schemas.CAMPAIGN.fieldNames()), "keyed-rows")
    keyed.write.mode("append").parquet(table_path)
    return keyed


def load_source_tables(spark: SparkSession, folder: str, extracts: dict[str, DataFrame]) -> DataFrame:
    """Create the source tables in ``folder`` and add the extracts' rows that they accept.

    A row is rejected when a required value is missing, its name is too long, or it refers to
    a parent that is not stored. Ids that a table holds already are left alone, so a
    repeated load adds nothing. Returns ``table_name, stored, rejected``: the table's rows and
    the extract's distinct ids that were turned away.
    """
    report = None
    for name, (schema, reference, parent) in SOURCE_TABLES.items():
        path = table_path(folder, name)
        tables.create_table(spark, path, schema)
        accepted = accepted_values(extracts[name])
        rows = extracts[name]
        if parent:
            keys = tables.read_table(spark, table_path(folder, parent), SOURCE_TABLES[parent][0]).select(
                F.col("id").alias(reference), F.lit(True).alias("_has_parent"))
            rows = rows.join(bounded_broadcast(keys)[0], reference, "left")
            accepted &= F.col(reference).isNull() | F.col("_has_parent").isNotNull()
        held = tables.read_table(spark, path, schema).select("id")
        new = (rows.where(accepted).select(*schema.fieldNames()).dropDuplicates(["id"])
               .join(held, "id", "left_anti").select(*schema.fieldNames()))
        new.write.mode("append").parquet(path)
        counts = (tables.read_table(spark, path, schema).agg(F.count(F.lit(1)).alias("stored"))
                  .join(rows.where(~accepted).agg(F.count_distinct("id").alias("rejected"))))
        line = counts.select(F.lit(name).alias("table_name"), "stored", "rejected")
        report = line if report is None else report.unionByName(line)
    return report
