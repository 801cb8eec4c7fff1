-- Revenue per campaign of the last touch within seven days.
WITH orders AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
touches AS (
    SELECT customer_id, event_time, arg_max(campaign_id, event_id) AS campaign_id
    FROM web_events WHERE campaign_id IS NOT NULL
    GROUP BY 1, 2
),
credited AS (
    SELECT orders.*, if(event_time >= ordered_at - INTERVAL 7 DAY, campaign_id, NULL) AS campaign_id
    FROM orders
    ASOF LEFT JOIN touches ON orders.customer_id = touches.customer_id AND ordered_at >= event_time
)
SELECT campaign_id, channel, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue
FROM credited LEFT JOIN campaigns USING (campaign_id)
GROUP BY ALL
