"""Session settings and the shared folder that jobs write their tables to.

Times are naive wall-clock values, so every job runs with a UTC session time zone:
no conversion then shifts a wall-clock second or day. Adaptive execution re-plans
joins at run time (a side whose measured size is under the broadcast threshold is
broadcast, otherwise the join shuffles and hot keys are split by the skew-join rule)
and coalesces small shuffle partitions.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every adstar job relies on.
SESSION_SETTINGS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Target bytes per shuffle partition and per input split for large inputs.
SHUFFLE_PARTITION_BYTES = 256 * 1024 * 1024
INPUT_SPLIT_BYTES = 512 * 1024 * 1024


def sizing_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Shuffle and split sizes for jobs reading about ``input_bytes`` on ``cores`` cores.

    The shuffle gets enough partitions for about 256 MB each (at least two waves
    of tasks), so a partition fits in executor memory; adaptive execution then
    coalesces the ones that turn out small and splits skewed ones. Input splits
    of 512 MB keep the number of scan tasks manageable on very large tables.
    """
    partitions = max(2 * cores, -(-input_bytes // SHUFFLE_PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(INPUT_SPLIT_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SHUFFLE_PARTITION_BYTES // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(SHUFFLE_PARTITION_BYTES),
    }


def build_session(master: str | None = None, app_name: str = "adstar",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings adstar expects.

    For large inputs pass ``extra=sizing_settings(input_bytes, cores)``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is the shared file system every executor can reach. Only
    when a local session names none is a private folder made and registered; on a
    cluster that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adstar-checkpoint-"))
        configured = spark.sparkContext.getCheckpointDir()
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/adstar/{job}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, table: str) -> str:
    """Path of ``table`` inside a warehouse folder (local path or URI)."""
    return f"{folder.rstrip('/')}/{table}"


@contextmanager
def staged(df: DataFrame, label: str):
    """:func:`stage` for results used only inside the ``with`` block.

    The folder was made by this call, so it is removed again when the block ends.
    """
    spark = df.sparkSession
    path = job_folder(spark, f"stage-{label}")
    df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared checkpoint folder and read it back.

    Used where a result is read more than once or must not change between reads:
    the plan runs a single time (an eager ``checkpoint`` would run it twice unless
    persisted), the lineage is cut, and the files sit on the shared file system,
    so losing an executor loses nothing.
    """
    spark = df.sparkSession
    path = job_folder(spark, f"stage-{label}")
    df.write.parquet(path)
    return spark.read.parquet(path)
