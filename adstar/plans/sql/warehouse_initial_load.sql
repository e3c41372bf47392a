-- Row counts of the six warehouse tables after a full load.
WITH vi AS (SELECT DISTINCT id, campaign_id, created_at FROM ad_impressions
            WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)),
vc AS (SELECT DISTINCT id, campaign_id, created_at FROM ad_clicks
       WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign))
SELECT 'time_dimension' AS table_name, CAST(DATE '2027-01-01' - DATE '2020-01-01' + 1 AS BIGINT) AS row_count
UNION ALL SELECT 'campaign_dimension', CAST(COUNT(*) AS BIGINT) FROM campaign
UNION ALL SELECT 'fact_impressions', CAST(COUNT(*) AS BIGINT) FROM vi
UNION ALL SELECT 'fact_clicks', CAST(COUNT(*) AS BIGINT) FROM vc
UNION ALL SELECT 'daily_impressions', CAST(COUNT(DISTINCT (campaign_id, CAST(created_at AS DATE))) AS BIGINT) FROM vi
UNION ALL SELECT 'daily_clicks', CAST(COUNT(DISTINCT (campaign_id, CAST(created_at AS DATE))) AS BIGINT) FROM vc
