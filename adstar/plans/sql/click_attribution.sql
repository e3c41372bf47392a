-- Each valid click with the latest impression of its campaign 1 to 120 seconds before it.
WITH c AS (SELECT DISTINCT id, campaign_id, created_at FROM ad_clicks
           WHERE created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)),
i AS (SELECT DISTINCT id, campaign_id, created_at FROM ad_impressions WHERE created_at IS NOT NULL),
m AS (SELECT c.id AS click_id, c.campaign_id, c.created_at, i.id AS impression_id
      FROM c LEFT JOIN i ON i.campaign_id = c.campaign_id
                        AND i.created_at BETWEEN c.created_at - INTERVAL 120 SECOND AND c.created_at - INTERVAL 1 SECOND
      QUALIFY ROW_NUMBER() OVER (PARTITION BY c.id ORDER BY i.created_at DESC NULLS LAST, i.id DESC) = 1)
SELECT click_id, campaign_id, impression_id,
       CASE WHEN impression_id IS NULL THEN 'unmatched'
            WHEN ROW_NUMBER() OVER (PARTITION BY impression_id ORDER BY created_at, click_id) = 1 THEN 'first'
            ELSE 'repeated' END AS status
FROM m
