-- Source counts and overall click-through rate in one row.
WITH t AS (SELECT (SELECT COUNT(DISTINCT id) FROM advertiser) AS a,
                  (SELECT COUNT(DISTINCT id) FROM campaign) AS k,
                  (SELECT COUNT(DISTINCT id) FROM ad_impressions) AS i,
                  (SELECT COUNT(DISTINCT id) FROM ad_clicks) AS c)
SELECT CAST(a AS BIGINT) AS advertisers, CAST(k AS BIGINT) AS campaigns,
       CAST(i AS BIGINT) AS impressions, CAST(c AS BIGINT) AS clicks,
       CASE WHEN i = 0 THEN NULL ELSE CAST(c AS DOUBLE) / CAST(i AS DOUBLE) * 100 END AS ctr
FROM t
