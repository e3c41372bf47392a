"""Readers for the source extracts (one Parquet dataset per source table).

Every extract is read with its declared schema. Before reading, the schema stored
in the files is compared with the declared one, and an extract whose columns or
types differ is rejected instead of being silently cast or filled with NULLs.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adstar import schemas


class SchemaMismatchError(ValueError):
    """An extract's stored columns or types differ from its declared schema."""


def schema_differences(found: StructType, declared: StructType) -> list[str]:
    """Human-readable differences between a stored and a declared schema.

    Column order and nullability are not compared: Parquet columns are read by
    name, and the source's NOT NULL rules are checked row by row elsewhere.
    """
    found_types = {f.name: f.dataType for f in found.fields}
    declared_types = {f.name: f.dataType for f in declared.fields}
    problems = [f"missing column {name}" for name in declared_types if name not in found_types]
    problems += [f"unexpected column {name}" for name in found_types if name not in declared_types]
    problems += [
        f"column {name} is {found_types[name].simpleString()}, declared {dtype.simpleString()}"
        for name, dtype in declared_types.items()
        if name in found_types and found_types[name] != dtype
    ]
    return problems


# Extracts whose stored schema matched the declared one, by path, with the listing
# (file names, sizes and modification times) they had when checked.
_verified: dict[tuple[str, str], tuple] = {}


def listing_signature(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and modification times of the files at ``path`` (driver-side listing)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.listStatus(hadoop_path)
    return tuple(sorted((str(st.getPath().getName()), int(st.getLen()), int(st.getModificationTime()))
                        for st in statuses))


def read_extract(spark: SparkSession, path: str, schema: StructType, name: str = "") -> DataFrame:
    """Read one extract with ``schema``, rejecting it when the files disagree.

    The stored schema is merged over all files by a small Spark job, and only when the
    extract's files changed since it was last verified in this process. A file that
    merely lacks a column is not noticed.
    """
    key = (path, schema.json())
    signature = listing_signature(spark, path)
    if _verified.get(key) != signature:
        try:
            stored = spark.read.option("mergeSchema", "true").parquet(path).schema
        except PySparkException as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
            raise SchemaMismatchError(f"extract {name or path}: its files have different types") from error
        problems = schema_differences(stored, schema)
        if problems:
            raise SchemaMismatchError(f"extract {name or path}: " + "; ".join(problems))
        _verified[key] = signature
    return spark.read.schema(schema).parquet(path)


def extract_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read the source table ``table`` from a folder of ``<table>.parquet`` extracts."""
    return read_extract(spark, extract_path(source_dir, table), schemas.SOURCES[table], table)


class Sources:
    """The source extracts of one folder, each read (and checked) on first use."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_source(self.spark, self.source_dir, name)
        return self._tables[name]

    @property
    def advertiser(self) -> DataFrame:
        return self.table("advertiser")

    @property
    def campaign(self) -> DataFrame:
        return self.table("campaign")

    @property
    def campaign_updates(self) -> DataFrame:
        return self.table("campaign_updates")

    @property
    def impressions(self) -> DataFrame:
        return self.table("ad_impressions")

    @property
    def clicks(self) -> DataFrame:
        return self.table("ad_clicks")


def read_sources(spark: SparkSession, source_dir: str) -> Sources:
    """The source extracts in ``source_dir``, read lazily with declared schemas."""
    return Sources(spark, source_dir)
