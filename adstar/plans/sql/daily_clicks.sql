-- Distinct valid clicks per campaign and calendar day.
SELECT campaign_id,
       CAST(created_at AS DATE) AS created_at,
       CAST(COUNT(DISTINCT id) AS BIGINT) AS count_of_clicks
FROM ad_clicks
WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL
  AND campaign_id IN (SELECT id FROM campaign)
GROUP BY campaign_id, CAST(created_at AS DATE)
