-- Impressions, clicks, CTR and spend per advertiser and day.
WITH v AS (
  SELECT 'i' AS side, id, campaign_id, CAST(created_at AS DATE) AS d FROM ad_impressions
  WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)
  UNION
  SELECT 'c' AS side, id, campaign_id, CAST(created_at AS DATE) AS d FROM ad_clicks
  WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)),
daily AS (SELECT campaign_id, d, COUNT(*) FILTER (WHERE side = 'c') AS clicks,
                 COUNT(*) FILTER (WHERE side = 'i') AS impressions
          FROM v GROUP BY campaign_id, d),
a AS (SELECT c.advertiser_id, daily.d AS day, SUM(daily.impressions) AS impressions, SUM(daily.clicks) AS clicks,
             SUM(daily.impressions * c.bid) AS spend
      FROM daily JOIN campaign c ON c.id = daily.campaign_id
      GROUP BY c.advertiser_id, daily.d)
SELECT advertiser_id, day, CAST(impressions AS BIGINT) AS impressions, CAST(clicks AS BIGINT) AS clicks,
       CASE WHEN impressions = 0 THEN NULL ELSE CAST(clicks AS DOUBLE) / CAST(impressions AS DOUBLE) * 100 END AS ctr,
       CAST(spend AS DECIMAL(38,2)) AS spend
FROM a
