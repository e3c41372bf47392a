"""adstar: an advertising star schema built and reported with Spark DataFrames.

The package turns the advertiser, campaign, impression and click extracts of an
advertising back office into a Parquet star schema (campaign dimension, two fact
tables, two month-partitioned daily rollups and a calendar), keeps it current with
incremental batch loads or Structured Streaming, and reports click-through rate,
cost per click, budget use and campaign statistics.

Layout:

* ``adstar.schemas``      declared schemas of the source and warehouse tables
* ``adstar.session``      session settings and the shared job folder
* ``adstar.sources``      extract readers, JDBC reader and writer, warehouse sinks
* ``adstar.functions``    column expressions (day, second, month key, ratios)
* ``adstar.operators``    DataFrame-to-DataFrame building blocks
* ``adstar.plans``        whole jobs: loads, reports, checks, one per query name
* ``adstar.streaming``    checkpointed streaming loads
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
