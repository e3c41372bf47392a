"""Approximate distinct counts stay within their stated error against exact counts."""

from __future__ import annotations

from adstar.plans import reports


def relative_errors(approx, exact, keys, column):
    joined = approx.join(exact.withColumnRenamed(column, "exact"), keys)
    return [(r[column], r["exact"]) for r in joined.select(column, "exact").collect()]


def test_daily_estimates_have_the_exact_keys_and_bounded_error(spark, sf001):
    approx = reports.approx_daily_impressions(spark, sf001)
    exact = reports.daily_impressions(spark, sf001)
    keys = ["campaign_id", "created_at"]
    assert sorted(approx.select(*keys).collect()) == sorted(exact.select(*keys).collect())
    pairs = relative_errors(approx, exact, keys, "count_of_impressions")
    assert all(a > 0 and abs(a - e) <= 0.25 * e for a, e in pairs)
    big = [(a, e) for a, e in pairs if e >= 1000]
    assert sum(abs(a - e) <= 0.1 * e for a, e in big) >= 0.95 * len(big)


def test_campaign_estimates_keep_idle_campaigns_at_zero(spark, sf001):
    approx = {r[0]: r for r in reports.approx_campaign_stats(spark, sf001).collect()}
    exact_stats = {r["id"]: r for r in reports.campaign_stats(spark, sf001).collect()}
    for cid, row in exact_stats.items():
        for i, column in ((1, "impressions"), (2, "clicks")):
            e = row[column]
            a = approx[cid][i]
            assert (a == 0) if e == 0 else abs(a - e) <= 0.25 * e
