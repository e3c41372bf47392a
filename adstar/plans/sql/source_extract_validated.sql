-- Quarantine: one row per table, id and broken constraint.
SELECT 'advertiser' AS table_name, id, 'repeated_id' AS reason FROM advertiser GROUP BY id HAVING COUNT(*) > 1
UNION SELECT 'campaign', id, 'repeated_id' FROM campaign GROUP BY id HAVING COUNT(*) > 1
UNION SELECT 'ad_impressions', id, 'repeated_id' FROM ad_impressions GROUP BY id HAVING COUNT(*) > 1
UNION SELECT 'ad_clicks', id, 'repeated_id' FROM ad_clicks GROUP BY id HAVING COUNT(*) > 1
UNION SELECT 'ad_impressions', id, 'unknown_campaign' FROM ad_impressions
      WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT id FROM campaign)
UNION SELECT 'ad_clicks', id, 'unknown_campaign' FROM ad_clicks
      WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT id FROM campaign)
UNION SELECT 'campaign', id, 'unknown_advertiser' FROM campaign
      WHERE advertiser_id IS NOT NULL AND advertiser_id NOT IN (SELECT id FROM advertiser)
UNION SELECT 'advertiser', id, 'name_too_long' FROM advertiser WHERE length(name) > 255
UNION SELECT 'campaign', id, 'name_too_long' FROM campaign WHERE length(name) > 255
UNION SELECT 'advertiser', id, 'null_required' FROM advertiser WHERE name IS NULL
UNION SELECT 'campaign', id, 'null_required' FROM campaign WHERE name IS NULL OR bid IS NULL OR budget IS NULL
