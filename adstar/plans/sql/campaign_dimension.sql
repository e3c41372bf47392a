-- The campaign snapshot projected to id, bid and budget.
SELECT id AS campaign_id, bid, budget FROM campaign
