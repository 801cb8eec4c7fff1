-- Buyers over visitors per campaign.
WITH tracked AS (FROM web_events WHERE campaign_id IS NOT NULL AND visitor_id IS NOT NULL)
SELECT campaign_id, campaign_name, channel, count(DISTINCT visitor_id) AS visitors,
       count(DISTINCT visitor_id) FILTER (event_type = 'purchase') AS buyers,
       buyers / nullif(visitors, 0) AS conversion_rate
FROM campaigns FULL JOIN tracked USING (campaign_id)
GROUP BY 1, 2, 3
