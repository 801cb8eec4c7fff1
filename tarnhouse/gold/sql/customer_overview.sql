-- Each active customer's orders and events.
WITH orders AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
customers AS (
    SELECT * FROM crm_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, change_id DESC) = 1
),
events AS (SELECT DISTINCT * FROM web_events),
activity AS (
    SELECT customer_id, order_id, ordered_at, total_amount FROM orders
    UNION ALL BY NAME
    SELECT customer_id, event_id, campaign_id, event_time FROM events
)
SELECT customer_id, segment, count(order_id) AS order_count,
       coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue,
       min(ordered_at) AS first_order_at, max(ordered_at) AS last_order_at,
       count(event_id) AS event_count, count(DISTINCT campaign_id) AS campaign_count,
       max(event_time) AS last_seen_at
FROM customers LEFT JOIN activity USING (customer_id)
WHERE NOT is_deleted
GROUP BY 1, 2
