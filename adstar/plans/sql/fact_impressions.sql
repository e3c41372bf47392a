-- One row per distinct valid impression with advertiser, time to the second, bid and budget.
WITH e AS (SELECT DISTINCT id, campaign_id, created_at FROM ad_impressions
           WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL)
SELECT c.advertiser_id, e.campaign_id, CAST(date_trunc('second', e.created_at) AS TIMESTAMP) AS "timestamp",
       c.bid, c.budget
FROM e JOIN campaign c ON c.id = e.campaign_id
