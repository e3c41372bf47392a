-- Events the loads drop, per log, first matching reason and day.
WITH e AS (
  SELECT DISTINCT 'ad_impressions' AS table_name, id, campaign_id, created_at FROM ad_impressions
  UNION ALL
  SELECT DISTINCT 'ad_clicks', id, campaign_id, created_at FROM ad_clicks),
r AS (SELECT table_name, id, CAST(created_at AS DATE) AS day,
             CASE WHEN created_at IS NULL THEN 'null_time'
                  WHEN campaign_id IS NULL THEN 'null_campaign'
                  WHEN campaign_id NOT IN (SELECT id FROM campaign) THEN 'unknown_campaign' END AS reason
      FROM e)
SELECT table_name, reason, day, CAST(COUNT(DISTINCT id) AS BIGINT) AS events
FROM r WHERE reason IS NOT NULL GROUP BY table_name, reason, day
