-- Lifetime CTR and spend per advertiser owning at least one campaign.
WITH i AS (SELECT campaign_id, COUNT(DISTINCT id) AS n FROM ad_impressions
           WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL GROUP BY campaign_id),
     k AS (SELECT campaign_id, COUNT(DISTINCT id) AS n FROM ad_clicks
           WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL GROUP BY campaign_id),
s AS (SELECT c.advertiser_id, COUNT(*) AS campaigns, SUM(COALESCE(i.n, 0)) AS impressions,
             SUM(COALESCE(k.n, 0)) AS clicks, SUM(CAST(COALESCE(i.n, 0) * c.bid AS DECIMAL(31,2))) AS spend
      FROM campaign c LEFT JOIN i ON i.campaign_id = c.id LEFT JOIN k ON k.campaign_id = c.id
      GROUP BY c.advertiser_id)
SELECT a.id AS advertiser_id, a.name, CAST(s.campaigns AS BIGINT) AS campaigns,
       CAST(s.impressions AS BIGINT) AS impressions, CAST(s.clicks AS BIGINT) AS clicks,
       CASE WHEN s.impressions = 0 THEN NULL ELSE CAST(s.clicks AS DOUBLE) / CAST(s.impressions AS DOUBLE) * 100 END AS ctr,
       CAST(s.spend AS DECIMAL(38,2)) AS spend
FROM s JOIN advertiser a ON a.id = s.advertiser_id
