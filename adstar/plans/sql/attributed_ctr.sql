-- Impressions with a click 1 to 120 seconds later, per campaign and day of the impression.
WITH c AS (SELECT DISTINCT id, campaign_id, created_at FROM ad_clicks
           WHERE created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)),
i AS (SELECT DISTINCT id, campaign_id, created_at FROM ad_impressions
      WHERE created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)),
m AS (SELECT i.id, epoch_us(c.created_at) - epoch_us(i.created_at) AS us
      FROM c JOIN i ON i.campaign_id = c.campaign_id
                   AND i.created_at BETWEEN c.created_at - INTERVAL 120 SECOND AND c.created_at - INTERVAL 1 SECOND
      QUALIFY ROW_NUMBER() OVER (PARTITION BY c.id ORDER BY i.created_at DESC, i.id DESC) = 1),
f AS (SELECT id, MIN(us) / 1e6 AS seconds FROM m GROUP BY id)
SELECT campaign_id, CAST(created_at AS DATE) AS day, COUNT(*) AS impressions, COUNT(seconds) AS clicked,
       COUNT(seconds) / COUNT(*) * 100 AS attributed_ctr, MEDIAN(seconds) AS median_seconds
FROM i LEFT JOIN f USING (id) GROUP BY ALL
