"""Weighted hash tree: each key descends from a region to a rack to a shard.

At every level each child draws a number from the hash of the key and the child's
path, scaled by the child's weight, and the smallest draw wins. A child's draw does not
depend on its siblings, so a changed weight moves keys only into or out of that subtree.
Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: region -> rack -> shard -> weight
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]

#: Rows of one shard are numbered in so many independent groups.
SLOT_GROUPS = 1024


def shard_tree(shards: int, first: int = 8) -> Tree:
    """Equal shards: the first ones four to a region and two to a rack, later ones in regions of their own.

    A later shard adds a region and changes no other weight, so it takes keys only into itself.
    """
    tree: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(shards):
        region, rack = (shard // 4, shard // 2) if shard < first else (shard, shard)
        tree.setdefault(f"region-{region}", {}).setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def _drawn(key: Column, children: Mapping[str, tuple[float, Column]]) -> Column:
    """The value of the child that wins the weighted draw for ``key``."""
    def draw(path: str, weight: float) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(path)), 11) + F.lit(0.5)) / F.lit(float(2 ** 53))
        return -F.log(unit) / F.lit(weight)

    live = {path: child for path, child in children.items() if child[0] > 0}
    if len(live) == 1:
        return next(iter(live.values()))[1]
    draws = F.array(*[F.struct(draw(path, weight).alias("draw"), F.lit(i).alias("child"))
                      for i, (path, (weight, _)) in enumerate(live.items())])
    winner = F.array_min(draws)["child"]
    return F.element_at(F.array(*[value for _, value in live.values()]), winner + 1)


def shard_of(key: Column, tree: Tree) -> Column:
    """Shard (int) of ``key``; children without weight get nothing, and a NULL key is a key like others."""
    regions = {}
    for region, racks in tree.items():
        inner = {}
        for rack, shards in racks.items():
            leaves = {f"{region}/{rack}/{shard}": (weight, F.lit(shard)) for shard, weight in shards.items()}
            if (total := sum(shards.values())) > 0:
                inner[f"{region}/{rack}"] = (total, _drawn(key, leaves))
        if inner:
            regions[region] = (sum(weight for weight, _ in inner.values()), _drawn(key, inner))
    if not regions:
        raise ValueError("no shard has a weight")
    return _drawn(key, regions).cast("int")


def with_slots(rows: DataFrame, shard: str, order: list[str], groups: int = SLOT_GROUPS) -> DataFrame:
    """Add ``slot``: a number from 0 without gaps within each shard.

    A shard's rows are spread over ``groups`` hash groups of the first order column; each
    group starts where the ones before it end. The broadcast table has at most ``groups``
    rows for each shard.
    """
    rows = rows.withColumn("_group", F.pmod(F.xxhash64(F.col(order[0]), F.lit("slot")), F.lit(groups)).cast("int"))
    before = Window.partitionBy(shard).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(shard, "_group").agg(F.count(F.lit(1)).alias("_rows"))
              .select(shard, "_group", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy(shard, "_group").orderBy(*order)
    return (rows.withColumn("_number", F.row_number().over(within))
            .join(F.broadcast(starts), [shard, "_group"])
            .withColumn("slot", (F.col("_start") + F.col("_number") - 1).cast("long"))
            .drop("_group", "_number", "_start"))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for every document.

    ``size`` is the text's UTF-8 bytes (none for a missing text) plus 1, and ``grown_shard`` the
    shard with one shard more. Repeated rows each get a slot of their own.
    """
    key = F.col("doc_id")
    placed = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, shard_tree(shards)).alias("shard"),
        shard_of(key, shard_tree(shards + 1)).alias("grown_shard"))
    return with_slots(placed, "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
