-- Sales and traffic per segment and month.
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
    SELECT customer_id, ordered_at AS happened_at, order_id, total_amount FROM orders
    UNION ALL BY NAME
    SELECT customer_id, event_time AS happened_at, event_id, visitor_id FROM events
)
SELECT segment, date_trunc('month', happened_at)::DATE AS activity_month,
       count(order_id) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue,
       count(event_id) AS event_count, count(DISTINCT visitor_id) AS visitors,
       revenue::DOUBLE / nullif(visitors, 0) AS revenue_per_visitor
FROM activity LEFT JOIN customers USING (customer_id)
GROUP BY 1, 2
