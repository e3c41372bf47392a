-- Campaign days with more valid clicks than valid impressions.
WITH v AS (
  SELECT 'i' AS side, id, campaign_id, CAST(created_at AS DATE) AS d FROM ad_impressions
  WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)
  UNION
  SELECT 'c' AS side, id, campaign_id, CAST(created_at AS DATE) AS d FROM ad_clicks
  WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)),
daily AS (SELECT campaign_id, d, COUNT(*) FILTER (WHERE side = 'c') AS clicks,
                 COUNT(*) FILTER (WHERE side = 'i') AS impressions
          FROM v GROUP BY campaign_id, d)
SELECT campaign_id, d AS day, CAST(clicks AS BIGINT) AS clicks, CAST(impressions AS BIGINT) AS impressions,
       CAST(clicks - impressions AS BIGINT) AS surplus
FROM daily WHERE clicks > impressions
