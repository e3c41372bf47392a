"""The whole platform in one database of the session's catalog: source tables and star schema.

The tables are Parquet folders, and the catalog entries only name them. So they need no metastore
service, any session can register them again, and creating what exists leaves its rows alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adstar import schemas
from adstar.functions.columns import day_of
from adstar.plans.admin import SOURCE_TABLES, load_source_tables
from adstar.plans.common import inputs
from adstar.plans.warehouse import FACTS, KINDS, Warehouse, refresh
from adstar.session import job_folder, table_path
from adstar.sources import tables

#: Column that dates the rows of a table.
DATED = {name: next((c for c in ("created_at", "timestamp") if c in schema.fieldNames()), None)
         for name, schema in [*((n, s[0]) for n, s in SOURCE_TABLES.items()), *schemas.WAREHOUSE.items()]}


def stored_schema(name: str) -> StructType:
    """The columns that a table is stored with, partition column included."""
    if name in SOURCE_TABLES:
        return SOURCE_TABLES[name][0]
    schema = schemas.with_source_id(schemas.WAREHOUSE[name]) if name in FACTS.values() else schemas.WAREHOUSE[name]
    return schemas.with_month_key(schema) if name in KINDS else schema


class Platform:
    """Four source tables and six warehouse tables under ``folder``, named in ``database``."""

    def __init__(self, spark: SparkSession, folder: str, database: str = "adstar"):
        self.spark, self.folder, self.database = spark, folder, database
        self.warehouse = Warehouse(spark, table_path(folder, "warehouse"))
        self.sources = table_path(folder, "sources")

    def paths(self) -> dict[str, str]:
        return {**{name: table_path(self.sources, name) for name in SOURCE_TABLES},
                **{name: self.warehouse.path(name) for name in schemas.WAREHOUSE}}

    def create_tables(self) -> None:
        """Create the tables that are missing and name all ten in the catalog."""
        self.warehouse.create_tables()
        for name, (schema, _, _) in SOURCE_TABLES.items():
            tables.create_table(self.spark, table_path(self.sources, name), schema)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        for name, path in self.paths().items():
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored_schema(name).fields)
            parts = "PARTITIONED BY (yyyymm)" if name in KINDS else ""
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.database}.{name} ({columns}) USING parquet {parts} LOCATION '{path}'")

    def load(self, extracts: dict[str, DataFrame]) -> None:
        """Store the extracts' rows that the constraints allow, then bring the warehouse up to date from them."""
        self.create_tables()
        load_source_tables(self.spark, self.sources, extracts)
        campaign, impressions, clicks = (tables.read_table(self.spark, table_path(self.sources, name), SOURCE_TABLES[name][0])
                                         for name in ("campaign", "impressions", "clicks"))
        refresh(self.warehouse, campaign, impressions, clicks)
        for name in self.paths():
            if name in KINDS:
                self.spark.catalog.recoverPartitions(f"{self.database}.{name}")
            self.spark.catalog.refreshTable(f"{self.database}.{name}")

    def listing(self) -> DataFrame:
        """``table_name, row_count, last_day`` of every table that the catalog lists."""
        found = []
        for table in self.spark.catalog.listTables(self.database):
            if table.name in DATED:
                dated = DATED[table.name]
                last = F.max(day_of(dated)) if dated else F.lit(None).cast("date")
                found.append(self.spark.table(f"{self.database}.{table.name}")
                             .agg(F.count(F.lit(1)).alias("row_count"), last.alias("last_day"))
                             .select(F.lit(table.name).alias("table_name"), "row_count", "last_day"))
        return reduce(DataFrame.unionByName, found)


def platform_setup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set up all ten tables from the extracts and list them with their rows and latest day."""
    s = inputs(spark, source_dir).sources
    folder = job_folder(spark, "platform_setup")
    platform = Platform(spark, folder, "adstar_" + folder.rpartition("-")[2])
    platform.load({"advertiser": s.advertiser, "campaign": s.campaign, "impressions": s.impressions, "clicks": s.clicks})
    return platform.listing()
