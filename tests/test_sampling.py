"""Exact stratified sampling, checked against a brute-force sort per group."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adstar.operators.sampling import stratified_sample
from adstar.plans import reports


def events(spark, sizes: dict[int, int]):
    rows = [(g * 1_000_000 + i, g) for g, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "id long, campaign_id long")


def brute_force(df, ratio, seed):
    scored = df.withColumn("score", F.xxhash64(F.lit(seed), F.col("id"))).toPandas()
    chosen = []
    for g, part in scored.groupby("campaign_id"):
        k = math.floor(len(part) * ratio)
        chosen += part.sort_values(["score", "id"]).head(k)["id"].tolist()
    return sorted(chosen)


@pytest.mark.parametrize("ratio", [0.0, 0.1, 0.29, 0.5, 1.0])
def test_matches_brute_force_with_a_hot_group(spark, ratio):
    df = events(spark, {1: 20000, 2: 100, 3: 9, 4: 1})
    got = sorted(r[0] for r in stratified_sample(df, "campaign_id", ratio, 7).select("id").collect())
    assert got == brute_force(df, ratio, 7)


@pytest.mark.parametrize("ratio", [0.1, 0.5])
def test_keyed_path_matches_brute_force(spark, ratio):
    """With no broadcast allowed, rows meet the thresholds on (group, bucket) keys."""
    df = events(spark, {1: 20000, 2: 100, 3: 9, 4: 1})
    got = stratified_sample(df, "campaign_id", ratio, 7, max_broadcast_rows=0).select("id")
    assert sorted(r[0] for r in got.collect()) == brute_force(df, ratio, 7)


def test_quota_is_exact_and_independent_of_partitioning(spark):
    df = events(spark, {1: 5000, 2: 333, 3: 29})
    a = stratified_sample(df, "campaign_id", 0.29, 11).select("id", "campaign_id")
    b = stratified_sample(df.repartition(13, "id"), "campaign_id", 0.29, 11).select("id", "campaign_id")
    assert sorted(a.collect()) == sorted(b.collect())
    per_group = {r[0]: r[1] for r in a.groupBy("campaign_id").count().collect()}
    assert per_group == {1: 1450, 2: 96, 3: 8}      # 29 * 0.29 = 8.41, truncated


def test_ties_in_score_are_broken_by_id(spark):
    df = spark.createDataFrame([(i, 1, 0) for i in range(10)], "id long, campaign_id long, score long")
    from adstar.operators.sampling import lowest_k_per_group

    quota = spark.createDataFrame([(1, 3)], "campaign_id long, k long")
    got = sorted(r[0] for r in lowest_k_per_group(df, "campaign_id", "score", "id", quota).select("id").collect())
    assert got == [0, 1, 2]


def test_ratio_outside_unit_interval_is_rejected(spark):
    with pytest.raises(ValueError):
        stratified_sample(events(spark, {1: 3}), "campaign_id", 1.5, 1)


def test_stand_in_clicks_follow_their_impression(spark, sf001):
    clicks = reports.stratified_click_sample(spark, sf001)
    impressions = spark.read.parquet(f"{sf001}/ad_impressions.parquet").dropDuplicates(["id"])
    joined = clicks.join(impressions.withColumnRenamed("id", "impression_id")
                         .withColumnRenamed("created_at", "shown_at")
                         .withColumnRenamed("campaign_id", "shown_campaign"), "impression_id")
    delays = joined.select((F.unix_micros(F.col("created_at").cast("timestamp"))
                            - F.unix_micros(F.col("shown_at").cast("timestamp"))).alias("d"),
                           (F.col("campaign_id") == F.col("shown_campaign")).alias("same"))
    stats = delays.agg(F.min("d"), F.max("d"), F.min(F.col("same").cast("int"))).first()
    assert stats[0] >= 1_000_000 and stats[1] <= 120_000_000 and stats[2] == 1
    assert clicks.count() == joined.count() == clicks.select("impression_id").distinct().count()
    again = reports.stratified_click_sample(spark, sf001)
    assert sorted(clicks.collect()) == sorted(again.collect())
    counts = pd.DataFrame(clicks.groupBy("campaign_id").count().collect(), columns=["c", "n"])
    assert (counts["n"] >= 1).all()
