-- Click-through rate per campaign and hour of the day from distinct valid events.
WITH v AS (
  SELECT 'i' AS side, id, campaign_id, hour(created_at) AS h FROM ad_impressions
  WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)
  UNION
  SELECT 'c' AS side, id, campaign_id, hour(created_at) AS h FROM ad_clicks
  WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)),
g AS (SELECT campaign_id, h, COUNT(*) FILTER (WHERE side = 'i') AS impressions,
             COUNT(*) FILTER (WHERE side = 'c') AS clicks
      FROM v GROUP BY campaign_id, h)
SELECT campaign_id, CAST(h AS INTEGER) AS hour, CAST(impressions AS BIGINT) AS impressions,
       CAST(clicks AS BIGINT) AS clicks,
       CASE WHEN impressions = 0 THEN NULL ELSE CAST(clicks AS DOUBLE) / CAST(impressions AS DOUBLE) * 100 END AS ctr
FROM g
