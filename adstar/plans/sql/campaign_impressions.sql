-- Distinct impressions of campaign 1, times as stored.
SELECT DISTINCT id, campaign_id, created_at FROM ad_impressions WHERE campaign_id = 1
