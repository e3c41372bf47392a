-- One row per distinct valid click with the campaign's advertiser and the time to the second.
WITH e AS (SELECT DISTINCT id, campaign_id, created_at FROM ad_clicks
           WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL)
SELECT c.advertiser_id, e.campaign_id, CAST(date_trunc('second', e.created_at) AS TIMESTAMP) AS "timestamp"
FROM e JOIN campaign c ON c.id = e.campaign_id
