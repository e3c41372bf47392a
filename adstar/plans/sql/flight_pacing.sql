-- Budget used to date against the share of the flight elapsed, per campaign and day.
WITH v AS (
  SELECT 'i' AS side, id, campaign_id, CAST(created_at AS DATE) AS d FROM ad_impressions
  WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)
  UNION
  SELECT 'c' AS side, id, campaign_id, CAST(created_at AS DATE) AS d FROM ad_clicks
  WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)),
daily AS (SELECT campaign_id, d, COUNT(*) FILTER (WHERE side = 'i') AS impressions
          FROM v GROUP BY campaign_id, d),
s AS (SELECT daily.campaign_id, daily.d AS day, c.budget, c.start_date, c.end_date,
             CAST(SUM(CAST(daily.impressions * c.bid AS DECIMAL(31,2))) OVER (
               PARTITION BY daily.campaign_id ORDER BY daily.d
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS spend_to_date
      FROM daily JOIN campaign c ON c.id = daily.campaign_id),
f AS (SELECT *, datediff('day', start_date, end_date) + 1 AS len,
             least(greatest(datediff('day', start_date, day) + 1, 0), datediff('day', start_date, end_date) + 1) AS elapsed
      FROM s WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date)
SELECT campaign_id, day, spend_to_date,
       CASE WHEN budget = 0 THEN NULL ELSE CAST(spend_to_date AS DOUBLE) / CAST(budget AS DOUBLE) * 100 END AS budget_used_pct,
       CAST(elapsed AS DOUBLE) / CAST(len AS DOUBLE) * 100 AS flight_elapsed_pct,
       CASE WHEN budget = 0 THEN spend_to_date > 0
            ELSE CAST(spend_to_date AS DOUBLE) / CAST(budget AS DOUBLE) > CAST(elapsed AS DOUBLE) / CAST(len AS DOUBLE)
       END AS ahead_of_flight
FROM f
