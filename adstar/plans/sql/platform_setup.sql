-- Rows and latest day of the four source tables under their constraints, and of the star schema built from them.
WITH a AS (SELECT DISTINCT id, CAST(created_at AS DATE) AS day FROM advertiser WHERE LENGTH(name) <= 255),
c AS (SELECT DISTINCT id, CAST(created_at AS DATE) AS day FROM campaign
      WHERE LENGTH(name) <= 255 AND (advertiser_id IS NULL OR advertiser_id IN (SELECT id FROM a))),
i AS (SELECT DISTINCT id, campaign_id, created_at, CAST(created_at AS DATE) AS day FROM ad_impressions
      WHERE campaign_id IS NULL OR campaign_id IN (SELECT id FROM c)),
k AS (SELECT DISTINCT id, campaign_id, created_at, CAST(created_at AS DATE) AS day FROM ad_clicks
      WHERE campaign_id IS NULL OR campaign_id IN (SELECT id FROM c)),
fi AS (SELECT * FROM i WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL),
fk AS (SELECT * FROM k WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL)
SELECT 'advertiser' AS table_name, COUNT(*) AS row_count, MAX(day) AS last_day FROM a
UNION ALL SELECT 'campaign', COUNT(*), MAX(day) FROM c
UNION ALL SELECT 'impressions', COUNT(*), MAX(day) FROM i
UNION ALL SELECT 'clicks', COUNT(*), MAX(day) FROM k
UNION ALL SELECT 'time_dimension', DATE '2027-01-01' - DATE '2020-01-01' + 1, DATE '2027-01-01'
UNION ALL SELECT 'campaign_dimension', COUNT(*), NULL FROM c
UNION ALL SELECT 'fact_impressions', COUNT(*), MAX(day) FROM fi
UNION ALL SELECT 'fact_clicks', COUNT(*), MAX(day) FROM fk
UNION ALL SELECT 'daily_impressions', COUNT(DISTINCT (campaign_id, day)), MAX(day) FROM fi
UNION ALL SELECT 'daily_clicks', COUNT(DISTINCT (campaign_id, day)), MAX(day) FROM fk
