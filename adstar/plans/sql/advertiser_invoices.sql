-- Monthly invoice lines: every impression at the bid in force when it was shown.
WITH v AS (
  SELECT id, bid, advertiser_id, updated_at, 0 AS later FROM campaign
  UNION SELECT id, bid, advertiser_id, updated_at, 1 AS later FROM campaign_updates),
e AS (SELECT DISTINCT id, campaign_id, created_at FROM ad_impressions WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL),
m AS (SELECT e.id, e.campaign_id, e.created_at, v.bid, v.advertiser_id, v.updated_at, v.later,
             v.updated_at IS NULL OR v.updated_at <= e.created_at AS begun
      FROM e JOIN v ON v.id = e.campaign_id),
priced AS (SELECT * FROM m
           QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY begun DESC, CASE WHEN begun THEN updated_at END DESC NULLS LAST,
                                      updated_at, later DESC) = 1)
SELECT CAST(DATE_TRUNC('month', p.created_at) AS DATE) AS month, p.advertiser_id, a.name AS advertiser_name, p.campaign_id, p.bid,
       COUNT(*) AS impressions, CAST(COUNT(*) * p.bid AS DECIMAL(31,2)) AS amount
FROM priced p LEFT JOIN advertiser a ON a.id = p.advertiser_id
GROUP BY 1, 2, 3, 4, 5
