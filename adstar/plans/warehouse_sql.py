"""The warehouse KPIs as Spark SQL over the stored tables.

Analysts who query the warehouse in SQL run these statements against the views
that ``Warehouse.register_views`` creates. They return the same rows as the
DataFrame reports in ``adstar.operators.kpis`` when the warehouse holds a full
load of the same extracts. Facts are aggregated per campaign before they meet the
dimension, so the joins see one row per campaign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from adstar.plans.warehouse import Warehouse

# Daily click-through rate per campaign and day present in both rollups.
DAILY_CTR = """
SELECT dc.campaign_id, dc.created_at, dc.count_of_clicks, di.count_of_impressions,
       dc.count_of_clicks / di.count_of_impressions * 100 AS ctr
FROM daily_clicks dc
JOIN daily_impressions di
  ON dc.campaign_id = di.campaign_id AND dc.created_at = di.created_at
ORDER BY ctr DESC, campaign_id, created_at
"""

# The stored rollups as listed by analysts.
DAILY_IMPRESSIONS = "SELECT campaign_id, created_at, count_of_impressions FROM daily_impressions"
DAILY_CLICKS = "SELECT campaign_id, created_at, count_of_clicks FROM daily_clicks"

# Cost of one click per campaign with clicks: clicks times bid over clicks.
COST_PER_CLICK = """
SELECT d.campaign_id, CAST(f.clicks * d.bid / f.clicks AS DECIMAL(10,2)) AS cost_per_click
FROM (SELECT campaign_id, COUNT(*) AS clicks FROM fact_clicks GROUP BY campaign_id) f
JOIN campaign_dimension d ON d.campaign_id = f.campaign_id
"""

# Spend at one bid per impression and its share of the budget (NULL for a zero budget).
BUDGET_UTILIZATION = """
SELECT campaign_id,
       CASE WHEN budget <> 0 THEN CAST(cost AS DOUBLE) / CAST(budget AS DOUBLE) * 100 END AS budget_used_pct,
       cost, budget
FROM (SELECT d.campaign_id, CAST(f.impressions * d.bid AS DECIMAL(31,2)) AS cost, d.budget
      FROM (SELECT campaign_id, COUNT(*) AS impressions FROM fact_impressions GROUP BY campaign_id) f
      JOIN campaign_dimension d ON d.campaign_id = f.campaign_id)
"""

KPI_SQL = {
    "daily_ctr": DAILY_CTR,
    "daily_impressions": DAILY_IMPRESSIONS,
    "daily_clicks": DAILY_CLICKS,
    "cost_per_click": COST_PER_CLICK,
    "budget_utilization": BUDGET_UTILIZATION,
}


def run_kpi(wh: Warehouse, name: str) -> DataFrame:
    """Run the KPI ``name`` in Spark SQL against the stored tables of ``wh``."""
    wh.register_views()
    return wh.spark.sql(KPI_SQL[name])
