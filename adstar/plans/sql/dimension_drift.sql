-- Snapshot dimension rows whose bid or budget differs from the current version.
WITH versions AS (
  SELECT *, 0 AS src FROM campaign
  UNION ALL
  SELECT *, 1 AS src FROM (SELECT DISTINCT * FROM campaign_updates)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, src DESC) AS rn
           FROM versions),
cur AS (SELECT id, name, bid, budget, start_date, end_date, advertiser_id, updated_at, created_at
        FROM ranked WHERE rn = 1)
SELECT s.id AS campaign_id, s.bid AS stored_bid, cur.bid AS current_bid,
       s.budget AS stored_budget, cur.budget AS current_budget
FROM campaign s JOIN cur ON cur.id = s.id
WHERE s.bid IS DISTINCT FROM cur.bid OR s.budget IS DISTINCT FROM cur.budget
