-- Click-through rate per campaign and day present in both daily rollups.
WITH di AS (
  SELECT campaign_id, CAST(created_at AS DATE) AS d, COUNT(DISTINCT id) AS n
  FROM ad_impressions
  WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)
  GROUP BY 1, 2),
dc AS (
  SELECT campaign_id, CAST(created_at AS DATE) AS d, COUNT(DISTINCT id) AS n
  FROM ad_clicks
  WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)
  GROUP BY 1, 2)
SELECT dc.campaign_id,
       dc.d AS created_at,
       CAST(dc.n AS BIGINT) AS count_of_clicks,
       CAST(di.n AS BIGINT) AS count_of_impressions,
       CAST(dc.n AS DOUBLE) / CAST(di.n AS DOUBLE) * 100 AS ctr
FROM dc JOIN di ON dc.campaign_id = di.campaign_id AND dc.d = di.d
ORDER BY ctr DESC, campaign_id, created_at
