-- First day on which each campaign's spend to date passes its budget.
WITH v AS (
  SELECT DISTINCT id, campaign_id, CAST(created_at AS DATE) AS d FROM ad_impressions
  WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)),
daily AS (SELECT campaign_id, d, COUNT(*) AS impressions FROM v GROUP BY campaign_id, d),
s AS (SELECT daily.campaign_id, daily.d, c.budget,
             CAST(SUM(CAST(daily.impressions * c.bid AS DECIMAL(31,2))) OVER (
               PARTITION BY daily.campaign_id ORDER BY daily.d
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS spend_to_date
      FROM daily JOIN campaign c ON c.id = daily.campaign_id),
o AS (SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY d) AS rn FROM s WHERE spend_to_date > budget)
SELECT campaign_id, d AS day, spend_to_date, budget,
       CAST(spend_to_date - budget AS DECIMAL(38,2)) AS overspend,
       CASE WHEN budget = 0 THEN NULL ELSE CAST(spend_to_date AS DOUBLE) / CAST(budget AS DOUBLE) * 100 END AS budget_used_pct
FROM o WHERE rn = 1
