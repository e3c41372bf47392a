-- Whether each campaign is on budget.
WITH i AS (SELECT campaign_id, COUNT(DISTINCT id) AS n FROM ad_impressions
           WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL GROUP BY campaign_id),
     k AS (SELECT campaign_id, COUNT(DISTINCT id) AS n FROM ad_clicks
           WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL GROUP BY campaign_id),
s AS (SELECT c.id AS campaign_id, COALESCE(i.n, 0) AS impressions, COALESCE(k.n, 0) AS clicks,
             CAST(COALESCE(i.n, 0) * c.bid AS DECIMAL(31,2)) AS cost, c.budget, c.bid
      FROM campaign c LEFT JOIN i ON i.campaign_id = c.id LEFT JOIN k ON k.campaign_id = c.id)
SELECT campaign_id, CAST(impressions AS BIGINT) AS impressions, CAST(clicks AS BIGINT) AS clicks, cost, budget,
       CASE WHEN clicks > 0 THEN bid END AS cost_per_click,
       CASE WHEN budget = 0 THEN NULL ELSE CAST(cost AS DOUBLE) / CAST(budget AS DOUBLE) * 100 END AS budget_used_pct,
       cost > budget AS over_budget
FROM s
