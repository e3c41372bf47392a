-- Current version of every campaign across the snapshot and the later extract.
WITH versions AS (
  SELECT *, 0 AS src FROM campaign
  UNION ALL
  SELECT *, 1 AS src FROM (SELECT DISTINCT * FROM campaign_updates)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, src DESC) AS rn
           FROM versions),
cur AS (SELECT id, name, bid, budget, start_date, end_date, advertiser_id, updated_at, created_at
        FROM ranked WHERE rn = 1)
SELECT * FROM cur
