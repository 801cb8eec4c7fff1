-- Every event with the year in which it arrived.
SELECT event_id, received_at, customer_id, campaign_id, sku, order_id, page_url,
       year(received_at)::INT AS _year
FROM web_events
