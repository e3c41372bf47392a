-- Event ids delivered more than once, per log.
SELECT 'ad_impressions' AS table_name, id, CAST(COUNT(*) AS BIGINT) AS copies,
       any_value(campaign_id) AS campaign_id, any_value(created_at) AS created_at
FROM ad_impressions GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'ad_clicks', id, CAST(COUNT(*) AS BIGINT), any_value(campaign_id), any_value(created_at)
FROM ad_clicks GROUP BY id HAVING COUNT(*) > 1
