-- Campaigns without any valid impression or click.
SELECT id, name, advertiser_id, start_date, end_date FROM campaign
WHERE id NOT IN (SELECT campaign_id FROM ad_impressions WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL)
  AND id NOT IN (SELECT campaign_id FROM ad_clicks WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL)
