-- All distinct clicks over all distinct impressions; no row without impressions.
WITH t AS (SELECT (SELECT COUNT(DISTINCT id) FROM ad_impressions) AS i,
                  (SELECT COUNT(DISTINCT id) FROM ad_clicks) AS c)
SELECT CAST(c AS DOUBLE) / CAST(i AS DOUBLE) * 100 AS ctr FROM t WHERE i > 0
