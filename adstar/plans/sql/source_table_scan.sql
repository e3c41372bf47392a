-- The impression table exactly as held.
SELECT id, campaign_id, created_at FROM ad_impressions
