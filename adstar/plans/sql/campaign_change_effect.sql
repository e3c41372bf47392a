-- Delivery, CTR and spend of each campaign version, beside the version before.
WITH v AS (
  SELECT DISTINCT id, bid, budget, updated_at FROM campaign_updates WHERE id IS NOT NULL
  UNION ALL SELECT DISTINCT id, bid, budget, updated_at FROM campaign c
  WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM campaign_updates u WHERE u.id = c.id AND u.updated_at IS NOT DISTINCT FROM c.updated_at)),
n AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY updated_at NULLS FIRST) AS version FROM v),
e AS (
  SELECT DISTINCT 'i' AS kind, id, campaign_id, created_at FROM ad_impressions
  UNION ALL SELECT DISTINCT 'c', id, campaign_id, created_at FROM ad_clicks),
m AS (
  SELECT e.kind, e.id, e.campaign_id, e.created_at,
         COALESCE(MAX(n.version) FILTER (WHERE n.updated_at IS NULL OR n.updated_at <= e.created_at), 1) AS version
  FROM e JOIN n ON n.id = e.campaign_id WHERE e.created_at IS NOT NULL GROUP BY ALL),
s AS (
  SELECT n.id AS campaign_id, n.version, n.updated_at, n.bid, n.budget,
         COUNT(*) FILTER (WHERE m.kind = 'i') AS impressions, COUNT(*) FILTER (WHERE m.kind = 'c') AS clicks,
         COUNT(DISTINCT CAST(m.created_at AS DATE)) FILTER (WHERE m.kind = 'i') AS active_days
  FROM n LEFT JOIN m ON m.campaign_id = n.id AND m.version = n.version GROUP BY ALL),
r AS (SELECT *, CASE WHEN impressions > 0 THEN CAST(clicks AS DOUBLE) / CAST(impressions AS DOUBLE) * 100 END AS ctr FROM s)
SELECT campaign_id, updated_at, bid, budget, impressions, clicks, active_days,
       CAST(impressions * bid AS DECIMAL(31,2)) AS spend, ctr,
       LAG(bid) OVER w AS previous_bid, LAG(ctr) OVER w AS previous_ctr
FROM r WINDOW w AS (PARTITION BY campaign_id ORDER BY version)
