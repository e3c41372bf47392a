-- Spend at one bid per valid impression and its share of the budget.
WITH f AS (
  SELECT DISTINCT id, campaign_id FROM ad_impressions
  WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL),
n AS (SELECT campaign_id, COUNT(*) AS impressions FROM f GROUP BY campaign_id),
s AS (SELECT c.id AS campaign_id, CAST(n.impressions * c.bid AS DECIMAL(31,2)) AS cost, c.budget
      FROM n JOIN campaign c ON c.id = n.campaign_id)
SELECT campaign_id,
       CASE WHEN budget = 0 THEN NULL ELSE CAST(cost AS DOUBLE) / CAST(budget AS DOUBLE) * 100 END AS budget_used_pct,
       cost, budget
FROM s
