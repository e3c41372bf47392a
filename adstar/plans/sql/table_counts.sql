-- Distinct ids of the four source tables.
SELECT (SELECT CAST(COUNT(DISTINCT id) AS BIGINT) FROM advertiser) AS advertisers,
       (SELECT CAST(COUNT(DISTINCT id) AS BIGINT) FROM campaign) AS campaigns,
       (SELECT CAST(COUNT(DISTINCT id) AS BIGINT) FROM ad_impressions) AS impressions,
       (SELECT CAST(COUNT(DISTINCT id) AS BIGINT) FROM ad_clicks) AS clicks
