-- Violations of the source constraints per table and rule.
SELECT 'advertiser' AS table_name, 'primary_key' AS rule,
       CAST(COUNT(*) - COUNT(DISTINCT id) AS BIGINT) AS violations FROM advertiser
UNION ALL SELECT 'advertiser', 'not_null', CAST(COUNT(*) FILTER (WHERE id IS NULL OR name IS NULL) AS BIGINT) FROM advertiser
UNION ALL SELECT 'advertiser', 'length', CAST(COUNT(*) FILTER (WHERE length(name) > 255) AS BIGINT) FROM advertiser
UNION ALL SELECT 'campaign', 'primary_key', CAST(COUNT(*) - COUNT(DISTINCT id) AS BIGINT) FROM campaign
UNION ALL SELECT 'campaign', 'foreign_key',
       CAST(COUNT(*) FILTER (WHERE advertiser_id IS NOT NULL AND advertiser_id NOT IN (SELECT id FROM advertiser)) AS BIGINT)
       FROM campaign
UNION ALL SELECT 'campaign', 'not_null',
       CAST(COUNT(*) FILTER (WHERE id IS NULL OR name IS NULL OR bid IS NULL OR budget IS NULL) AS BIGINT) FROM campaign
UNION ALL SELECT 'campaign', 'length', CAST(COUNT(*) FILTER (WHERE length(name) > 255) AS BIGINT) FROM campaign
UNION ALL SELECT 'ad_impressions', 'primary_key', CAST(COUNT(*) - COUNT(DISTINCT id) AS BIGINT) FROM ad_impressions
UNION ALL SELECT 'ad_impressions', 'foreign_key',
       CAST(COUNT(*) FILTER (WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT id FROM campaign)) AS BIGINT)
       FROM ad_impressions
UNION ALL SELECT 'ad_clicks', 'primary_key', CAST(COUNT(*) - COUNT(DISTINCT id) AS BIGINT) FROM ad_clicks
UNION ALL SELECT 'ad_clicks', 'foreign_key',
       CAST(COUNT(*) FILTER (WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT id FROM campaign)) AS BIGINT)
       FROM ad_clicks
