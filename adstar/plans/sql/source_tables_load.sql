-- Distinct ids that each source table stores and rejects, parents first.
WITH a AS (SELECT DISTINCT id, (LENGTH(name) <= 255) IS TRUE AS ok FROM advertiser),
c AS (SELECT DISTINCT id, (LENGTH(name) <= 255 AND bid IS NOT NULL AND budget IS NOT NULL
             AND (advertiser_id IS NULL OR advertiser_id IN (SELECT id FROM a WHERE ok))) IS TRUE AS ok FROM campaign),
i AS (SELECT DISTINCT id, campaign_id IS NULL OR campaign_id IN (SELECT id FROM c WHERE ok) AS ok FROM ad_impressions),
k AS (SELECT DISTINCT id, campaign_id IS NULL OR campaign_id IN (SELECT id FROM c WHERE ok) AS ok FROM ad_clicks),
t AS (SELECT 'advertiser' AS table_name, * FROM a UNION ALL SELECT 'campaign', * FROM c
      UNION ALL SELECT 'impressions', * FROM i UNION ALL SELECT 'clicks', * FROM k)
SELECT table_name, COUNT(*) FILTER (WHERE ok) AS stored, COUNT(*) FILTER (WHERE NOT ok) AS rejected
FROM t GROUP BY table_name
