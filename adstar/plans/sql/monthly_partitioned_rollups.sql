-- What each month partition of the two daily rollups holds.
WITH v AS (
  SELECT 'daily_impressions' AS rollup, campaign_id, CAST(created_at AS DATE) AS d, COUNT(DISTINCT id) AS n
  FROM ad_impressions
  WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)
  GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'daily_clicks', campaign_id, CAST(created_at AS DATE), COUNT(DISTINCT id)
  FROM ad_clicks
  WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)
  GROUP BY 1, 2, 3)
SELECT rollup, CAST(year(d) * 100 + month(d) AS INTEGER) AS yyyymm, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(SUM(n) AS BIGINT) AS events, CAST(COUNT(DISTINCT campaign_id) AS BIGINT) AS campaigns,
       MIN(d) AS first_day, MAX(d) AS last_day
FROM v GROUP BY rollup, year(d) * 100 + month(d)
