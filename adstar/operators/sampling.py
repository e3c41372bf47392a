"""Exact, seeded, per-group sampling without sorting any whole group.

A stratified sample takes exactly ``floor(n * ratio)`` rows of each group of ``n``
rows, without replacement. Sorting each group by a random key would put a group
holding a third of all rows into one task. Instead every row gets a 64-bit seeded
hash as its score, and the ``k`` lowest scores of a group are found by narrowing
histograms: the two leading digits of the score (10 and 16 bits) are examined
in turn; at each digit the rows still in question are counted per (group, digit
value), a running count over at most 1,024 or 65,536 buckets per group finds the
threshold bucket where the quota is reached, rows in lower buckets are taken,
and only the threshold bucket goes on. The thresholds (one row per group) are
broadcast when their count allows; otherwise rows are joined on (group, bucket),
so a hot group is spread over up to 1,024 keys. After two digits a group's
threshold bucket holds about ``n / 2**26`` rows, which are ranked exactly by
(score, id).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstar.functions.columns import plus_seconds
from adstar.operators.events import BROADCAST_CAMPAIGN_ROWS, bounded_broadcast
from adstar.session import stage

# Widths of the two leading digits of the 64-bit score that are examined. The
# first is narrow, so its histogram has at most 1,024 buckets per group and
# collapses map-side; after both, a group's threshold bucket holds about
# n / 2**26 of its n rows (some 15,000 for a trillion-row group).
LEVEL_BITS = (10, 16)


def digit(score: Column, level: int) -> Column:
    """Digit ``level`` (0 = most significant) of a signed 64-bit score, in score order."""
    width = LEVEL_BITS[level]
    shift = 64 - sum(LEVEL_BITS[:level]) - width
    if level == 0:
        return F.shiftright(score, shift)
    return F.shiftright(score, shift).bitwiseAND(F.lit((1 << width) - 1))


def _histogram(candidates: DataFrame, group: str, level: int, score: str) -> DataFrame:
    """Rows per (group, digit value) among ``candidates``."""
    return (candidates.groupBy(group, digit(F.col(score), level).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n")))


def _running(hist: DataFrame, group: str) -> DataFrame:
    """``hist`` with the running count ``upto`` and the count ``before`` each bucket.

    The window spans at most 65,536 buckets of one group, whatever the group size.
    """
    running = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.withColumn("upto", F.sum("n").over(running)).withColumn("before", F.col("upto") - F.col("n"))


def _level(rows: DataFrame, group: str, score: str, level: int, hist: DataFrame,
           max_broadcast_rows: int) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` at one digit: rows taken outright, and the boundary candidates.

    ``hist`` holds ``group, bucket, n, need``. Each group's threshold is the bucket
    where its running count reaches the quota: lower buckets are taken, and the
    threshold bucket's rows go on with what the group still needs. When the
    threshold table (one row per group) is small enough to broadcast, rows meet
    it in a broadcast join; otherwise rows are joined on (group, bucket), which
    spreads a hot group over its buckets.
    """
    ranked = _running(hist, group)
    bucket = digit(F.col(score), level)
    # One row per group, staged so the histogram behind it is computed once.
    thresholds = stage(ranked.where(F.col("upto") >= F.col("need"))
                       .groupBy(group)
                       .agg(F.min_by(F.struct(F.col("bucket").alias("t"),
                                              (F.col("need") - F.col("before")).alias("rest")),
                                     F.col("bucket")).alias("x"))
                       .select(group, F.col("x.t").alias("t"), F.col("x.rest").alias("rest")),
                       f"sample-thresholds-{level}")
    small, broadcast = bounded_broadcast(thresholds, max_broadcast_rows)
    base = rows.drop("need")
    if broadcast:
        joined = base.join(small, group, "inner")
        taken = joined.where(bucket < F.col("t")).drop("t", "rest")
        boundary = joined.where(bucket == F.col("t")).withColumnRenamed("rest", "need").drop("t")
        return taken, boundary
    whole = ranked.where(F.col("upto") < F.col("need")).select(group, "bucket")
    edge = thresholds.select(group, F.col("t").alias("bucket"), F.col("rest").alias("need"))
    keyed = base.withColumn("bucket", bucket)
    taken = keyed.join(whole, [group, "bucket"], "left_semi").drop("bucket")
    boundary = keyed.join(edge, [group, "bucket"], "inner").drop("bucket")
    return taken, boundary


def lowest_k_per_group(rows: DataFrame, group: str, score: str, tie: str, quota: DataFrame,
                       max_broadcast_rows: int = BROADCAST_CAMPAIGN_ROWS) -> DataFrame:
    """Rows of ``rows`` among the ``k`` lowest ``(score, tie)`` of their group.

    ``quota`` holds ``group, k``; groups absent from it or with ``k <= 0`` get no rows.
    Exact for any group size; no task ever holds a whole group. ``rows`` is read
    three times, so pass a stored (staged) frame when it is expensive to compute.
    """
    need = quota.where(F.col("k") > 0).select(group, F.col("k").alias("need"))
    hist = _histogram(rows, group, 0, score).join(need, group, "inner")
    return _lowest_k(rows, group, score, tie, hist, max_broadcast_rows)


def _lowest_k(rows: DataFrame, group: str, score: str, tie: str, hist0: DataFrame,
              max_broadcast_rows: int) -> DataFrame:
    taken0, boundary0 = _level(rows, group, score, 0, hist0, max_broadcast_rows)
    # Rows of each group's threshold bucket: about n / 1,024 of a group's n rows.
    candidates = stage(boundary0, "sample-boundary")
    hist1 = _histogram(candidates, group, 1, score).join(
        candidates.select(group, "need").distinct(), group, "inner")
    taken1, rest = _level(candidates, group, score, 1, hist1, max_broadcast_rows)
    # What is left of each group is its threshold bucket after two digits: about
    # n / 2**26 rows, ranked exactly.
    by_score = Window.partitionBy(group).orderBy(score, tie)
    last = (rest.withColumn("rank", F.row_number().over(by_score))
            .where(F.col("rank") <= F.col("need")).drop("rank", "need"))
    return reduce(DataFrame.unionByName, [taken0, taken1, last])


def stratified_sample(rows: DataFrame, group: str, ratio: float, seed: int, id_column: str = "id",
                      groups: DataFrame | None = None,
                      max_broadcast_rows: int = BROADCAST_CAMPAIGN_ROWS) -> DataFrame:
    """Exactly ``floor(n * ratio)`` distinct rows per group, chosen by a seeded hash.

    ``rows`` must hold one row per ``id_column``. ``groups`` optionally lists the
    groups to sample (others get no rows); it is applied to the per-group quota,
    so the raw rows are never joined on the group key alone. The scored rows are
    staged once; group sizes come from the first histogram, so the rows are read
    three times in all. The same seed and input give the same rows whatever the
    partitioning.
    """
    if not 0.0 <= ratio <= 1.0:
        raise ValueError(f"ratio must lie in [0, 1], got {ratio}")
    scored = stage(rows.withColumn("score", F.xxhash64(F.lit(seed), F.col(id_column))), "sample-scored")
    hist = _histogram(scored, group, 0, "score")
    quota = (hist.groupBy(group).agg(F.sum("n").alias("size"))
             .select(group, F.floor(F.col("size") * F.lit(float(ratio))).cast("bigint").alias("need"))
             .where(F.col("need") > 0))
    if groups is not None:
        quota = quota.join(groups.distinct(), group, "inner")
    hist = hist.join(quota, group, "inner")
    return _lowest_k(scored, group, "score", id_column, hist, max_broadcast_rows).drop("score")


def click_stand_ins(impressions: DataFrame, ratio: float, seed: int,
                    campaigns: DataFrame | None = None) -> DataFrame:
    """Stand-in clicks: a stratified sample of impressions, each 1 to 120 s later.

    ``impressions`` holds one row per impression id with ``campaign_id`` and a
    non-NULL ``created_at``; ``campaigns`` optionally restricts the campaigns
    sampled (a frame of ``campaign_id``).
    """
    chosen = stratified_sample(impressions, "campaign_id", ratio, seed, groups=campaigns)
    delay = F.pmod(F.xxhash64(F.lit(seed), F.lit("click delay"), F.col("id")), F.lit(120)) + 1
    return chosen.select(F.col("id").alias("impression_id"), "campaign_id",
                         plus_seconds("created_at", delay).alias("created_at"))
