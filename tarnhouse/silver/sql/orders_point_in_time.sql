-- Each order with its customer's state at the time.
WITH orders AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
customers AS (
    SELECT * FROM crm_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, change_id DESC) = 1
),
states AS (
    SELECT * FROM crm_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY change_id DESC) = 1
)
SELECT order_id, orders.customer_id, ordered_at, states.change_id, states.segment AS segment_then,
       states.city AS city_then, customers.segment AS segment_now
FROM orders
ASOF LEFT JOIN states ON orders.customer_id = states.customer_id AND ordered_at >= states.updated_at
LEFT JOIN customers ON orders.customer_id = customers.customer_id
