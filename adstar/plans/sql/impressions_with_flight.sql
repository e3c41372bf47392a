-- Distinct impressions of known campaigns with advertiser, money and flight, unfiltered.
WITH e AS (SELECT DISTINCT id, campaign_id, created_at FROM ad_impressions WHERE campaign_id IS NOT NULL)
SELECT e.id, e.campaign_id, c.advertiser_id, e.created_at, c.bid, c.budget, c.start_date, c.end_date
FROM e JOIN campaign c ON c.id = e.campaign_id
