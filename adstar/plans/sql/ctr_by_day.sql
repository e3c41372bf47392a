-- Click-through rate per campaign and day, keeping periods with one side only.
WITH v AS (
  SELECT 'i' AS side, id, campaign_id, CAST(created_at AS DATE) AS d FROM ad_impressions
  WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)
  UNION
  SELECT 'c' AS side, id, campaign_id, CAST(created_at AS DATE) AS d FROM ad_clicks
  WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)),
daily AS (SELECT campaign_id, d, COUNT(*) FILTER (WHERE side = 'c') AS clicks,
                 COUNT(*) FILTER (WHERE side = 'i') AS impressions
          FROM v GROUP BY campaign_id, d),
p AS (SELECT campaign_id, d AS period, SUM(clicks) AS clicks, SUM(impressions) AS impressions
      FROM daily GROUP BY campaign_id, d)
SELECT campaign_id, period, CAST(clicks AS BIGINT) AS clicks, CAST(impressions AS BIGINT) AS impressions,
       CASE WHEN impressions = 0 THEN NULL ELSE CAST(clicks AS DOUBLE) / CAST(impressions AS DOUBLE) * 100 END AS ctr
FROM p
