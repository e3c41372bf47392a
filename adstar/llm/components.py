"""Connected components of a graph held in DataFrames.

Each round hangs every node's larger neighbours on its smallest one, then its smaller
ones (the large-star and small-star steps), until all nodes hang on the smallest of
their component. Rounds grow with the logarithm of a component's diameter, and each one
is written to the shared folder, so a lost executor loses one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstar.session import stage


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """``edges`` have ``node > root``. Pre-aggregated minima, so a node with many edges costs little."""
    if large:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    else:
        both = edges
    least = both.groupBy("node").agg(F.min("root").alias("_least")).select(
        "node", F.least("node", "_least").alias("_least"))
    joined = both.join(least, "node")
    if large:
        moved = joined.where(F.col("root") > F.col("node")).select(F.col("root").alias("node"), F.col("_least").alias("root"))
    else:
        moved = joined.select(F.when(F.col("root") == F.col("_least"), F.col("node")).otherwise(F.col("root")).alias("node"),
                              F.col("_least").alias("root"))
    return moved.where(F.col("node") > F.col("root")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (two columns of ids) but the roots themselves."""
    a, b = links.columns
    edges = stage(links.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links")
    seen = _fingerprint(edges)
    while seen[0]:
        edges = stage(_star(_star(edges, large=True), large=False), "links")
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    return edges
