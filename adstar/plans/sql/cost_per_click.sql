-- Clicks times bid over clicks per campaign with at least one valid click.
WITH f AS (
  SELECT DISTINCT id, campaign_id FROM ad_clicks
  WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL),
n AS (SELECT campaign_id, COUNT(*) AS clicks FROM f GROUP BY campaign_id)
SELECT c.id AS campaign_id, CAST((n.clicks * c.bid) / n.clicks AS DECIMAL(10,2)) AS cost_per_click
FROM n JOIN campaign c ON c.id = n.campaign_id
