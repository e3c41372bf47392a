-- Per campaign with a known advertiser: names, distinct event counts, CTR (0 without impressions).
WITH i AS (SELECT campaign_id, COUNT(DISTINCT id) AS n FROM ad_impressions GROUP BY campaign_id),
     k AS (SELECT campaign_id, COUNT(DISTINCT id) AS n FROM ad_clicks GROUP BY campaign_id)
SELECT c.id, c.name, a.name AS advertiser,
       CAST(COALESCE(i.n, 0) AS BIGINT) AS impressions,
       CAST(COALESCE(k.n, 0) AS BIGINT) AS clicks,
       CASE WHEN COALESCE(i.n, 0) = 0 THEN 0.0
            ELSE CAST(COALESCE(k.n, 0) AS DOUBLE) / CAST(i.n AS DOUBLE) * 100 END AS ctr
FROM campaign c
JOIN advertiser a ON a.id = c.advertiser_id
LEFT JOIN i ON i.campaign_id = c.id
LEFT JOIN k ON k.campaign_id = c.id
ORDER BY c.id
