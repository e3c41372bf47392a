-- Latest version of each updated campaign id that the snapshot lacks.
WITH u AS (SELECT DISTINCT * FROM campaign_updates WHERE id NOT IN (SELECT id FROM campaign)),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) AS rn FROM u)
SELECT id AS campaign_id, bid, budget FROM r WHERE rn = 1
