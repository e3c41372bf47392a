-- Daily spend and budget used to date per campaign.
WITH v AS (
  SELECT 'i' AS side, id, campaign_id, CAST(created_at AS DATE) AS d FROM ad_impressions
  WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)
  UNION
  SELECT 'c' AS side, id, campaign_id, CAST(created_at AS DATE) AS d FROM ad_clicks
  WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)),
daily AS (SELECT campaign_id, d, COUNT(*) FILTER (WHERE side = 'c') AS clicks,
                 COUNT(*) FILTER (WHERE side = 'i') AS impressions
          FROM v GROUP BY campaign_id, d),
s AS (SELECT daily.campaign_id, daily.d AS day, daily.impressions, daily.clicks,
             CAST(daily.impressions * c.bid AS DECIMAL(31,2)) AS spend, c.budget
      FROM daily JOIN campaign c ON c.id = daily.campaign_id),
r AS (SELECT *, CAST(SUM(spend) OVER (PARTITION BY campaign_id ORDER BY day
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS spend_to_date
      FROM s)
SELECT campaign_id, day, CAST(impressions AS BIGINT) AS impressions, CAST(clicks AS BIGINT) AS clicks, spend,
       spend_to_date,
       CASE WHEN budget = 0 THEN NULL ELSE CAST(spend_to_date AS DOUBLE) / CAST(budget AS DOUBLE) * 100 END AS budget_used_pct,
       spend_to_date > budget AS over_budget
FROM r
