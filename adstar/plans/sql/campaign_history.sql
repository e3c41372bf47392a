-- Every distinct campaign version with the time its successor took over.
WITH versions AS (
  SELECT id, updated_at, bid, budget, end_date, 0 AS src FROM campaign
  UNION ALL
  SELECT id, updated_at, bid, budget, end_date, 1 AS src
  FROM (SELECT DISTINCT * FROM campaign_updates)),
o AS (SELECT *, lead(updated_at) OVER w AS valid_to,
             lead(src) OVER w IS NULL AS is_current
      FROM versions
      WINDOW w AS (PARTITION BY id ORDER BY updated_at ASC NULLS FIRST, src ASC))
SELECT id, updated_at, bid, budget, end_date, valid_to, is_current FROM o
