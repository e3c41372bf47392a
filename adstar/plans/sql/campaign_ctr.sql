-- Lifetime click-through rate per campaign with any valid event.
WITH v AS (
  SELECT 'i' AS side, id, campaign_id FROM ad_impressions
  WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)
  UNION
  SELECT 'c' AS side, id, campaign_id FROM ad_clicks
  WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)),
g AS (SELECT campaign_id, COUNT(*) FILTER (WHERE side = 'c') AS clicks,
             COUNT(*) FILTER (WHERE side = 'i') AS impressions
      FROM v GROUP BY campaign_id)
SELECT campaign_id, CAST(clicks AS BIGINT) AS clicks, CAST(impressions AS BIGINT) AS impressions,
       CASE WHEN impressions = 0 THEN NULL ELSE CAST(clicks AS DOUBLE) / CAST(impressions AS DOUBLE) * 100 END AS ctr
FROM g
