-- Valid impressions before the start or after the end of each campaign's flight.
WITH e AS (SELECT DISTINCT id, campaign_id, CAST(created_at AS DATE) AS d FROM ad_impressions
           WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL),
j AS (SELECT e.campaign_id,
             COALESCE(e.d < c.start_date, FALSE) AS before_start,
             COALESCE(e.d > c.end_date, FALSE) AS after_end
      FROM e JOIN campaign c ON c.id = e.campaign_id)
SELECT campaign_id, CAST(COUNT(*) AS BIGINT) AS impressions,
       CAST(COUNT(*) FILTER (WHERE before_start) AS BIGINT) AS before_start,
       CAST(COUNT(*) FILTER (WHERE after_end) AS BIGINT) AS after_end,
       CAST(COUNT(*) FILTER (WHERE before_start OR after_end) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS share_outside
FROM j GROUP BY campaign_id
