-- Valid events by calendar year, month and weekday (calendar 2020-01-01 to 2027-01-01).
WITH v AS (
  SELECT 'i' AS side, id, campaign_id, CAST(created_at AS DATE) AS d FROM ad_impressions
  WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)
  UNION
  SELECT 'c' AS side, id, campaign_id, CAST(created_at AS DATE) AS d FROM ad_clicks
  WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)),
daily AS (SELECT campaign_id, d, COUNT(*) FILTER (WHERE side = 'c') AS clicks,
                 COUNT(*) FILTER (WHERE side = 'i') AS impressions
          FROM v GROUP BY campaign_id, d),
cal AS (SELECT CAST(t AS DATE) AS d FROM generate_series(DATE '2020-01-01', DATE '2027-01-01', INTERVAL 1 DAY) AS g(t)),
g AS (SELECT CAST(year(cal.d) AS INTEGER) AS year, CAST(month(cal.d) AS INTEGER) AS month,
             CAST(isodow(cal.d) - 1 AS INTEGER) AS weekday,
             SUM(daily.impressions) AS impressions, SUM(daily.clicks) AS clicks
      FROM daily JOIN cal ON cal.d = daily.d
      GROUP BY 1, 2, 3)
SELECT year, month, weekday, CAST(impressions AS BIGINT) AS impressions, CAST(clicks AS BIGINT) AS clicks,
       CASE WHEN impressions = 0 THEN NULL ELSE CAST(clicks AS DOUBLE) / CAST(impressions AS DOUBLE) * 100 END AS ctr
FROM g
