-- Per advertiser and day: spend, spend to date and its share of the summed campaign budgets.
WITH v AS (
  SELECT 'i' AS side, id, campaign_id, CAST(created_at AS DATE) AS d FROM ad_impressions
  WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)
  UNION
  SELECT 'c' AS side, id, campaign_id, CAST(created_at AS DATE) AS d FROM ad_clicks
  WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)),
daily AS (SELECT campaign_id, d, COUNT(*) FILTER (WHERE side = 'c') AS clicks,
                 COUNT(*) FILTER (WHERE side = 'i') AS impressions
          FROM v GROUP BY campaign_id, d),
per_day AS (SELECT c.advertiser_id, daily.d AS day, SUM(daily.impressions) AS impressions,
                   SUM(daily.clicks) AS clicks, CAST(SUM(daily.impressions * c.bid) AS DECIMAL(38,2)) AS spend
            FROM daily JOIN campaign c ON c.id = daily.campaign_id
            GROUP BY c.advertiser_id, daily.d),
budgets AS (SELECT advertiser_id, CAST(SUM(budget) AS DECIMAL(38,2)) AS budget FROM campaign GROUP BY advertiser_id),
r AS (SELECT p.*, b.budget,
             CAST(SUM(p.spend) OVER (PARTITION BY p.advertiser_id ORDER BY p.day
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS spend_to_date
      FROM per_day p JOIN budgets b ON p.advertiser_id IS NOT DISTINCT FROM b.advertiser_id)
SELECT advertiser_id, day, CAST(impressions AS BIGINT) AS impressions, CAST(clicks AS BIGINT) AS clicks, spend,
       spend_to_date, budget,
       CASE WHEN budget = 0 THEN NULL ELSE CAST(spend_to_date AS DOUBLE) / CAST(budget AS DOUBLE) * 100 END AS budget_used_pct,
       spend_to_date > budget AS over_budget
FROM r
