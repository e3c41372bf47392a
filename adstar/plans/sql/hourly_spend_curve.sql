-- Share of a flight day's spend in each hour, averaged over a campaign's days with spend.
WITH e AS (SELECT DISTINCT i.id, i.campaign_id, CAST(i.created_at AS DATE) AS day, HOUR(i.created_at) AS hour, c.bid
           FROM ad_impressions i JOIN campaign c ON c.id = i.campaign_id
           WHERE CAST(i.created_at AS DATE) BETWEEN COALESCE(c.start_date, DATE '0001-01-01') AND COALESCE(c.end_date, DATE '9999-12-31')),
d AS (SELECT campaign_id, day, SUM(bid) AS spent FROM e GROUP BY campaign_id, day HAVING SUM(bid) <> 0),
h AS (SELECT campaign_id, day, hour, SUM(bid) AS spent FROM e GROUP BY campaign_id, day, hour)
SELECT d.campaign_id, CAST(t.hour AS INTEGER) AS hour, COUNT(*) AS days, CAST(SUM(COALESCE(h.spent, 0)) AS DECIMAL(31,2)) AS spend,
       AVG(CAST(COALESCE(h.spent, 0) AS DOUBLE) / CAST(d.spent AS DOUBLE)) AS avg_share
FROM d CROSS JOIN RANGE(24) t(hour)
LEFT JOIN h ON h.campaign_id = d.campaign_id AND h.day = d.day AND h.hour = t.hour
GROUP BY d.campaign_id, t.hour
