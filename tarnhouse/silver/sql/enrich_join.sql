-- Current orders with their customer's current details.
WITH orders AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
customers AS (
    SELECT * FROM crm_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, change_id DESC) = 1
)
SELECT order_id, orders.customer_id, ordered_at, total_amount,
       change_id IS NOT NULL AS customer_found, full_name, email, city, segment
FROM orders LEFT JOIN customers ON orders.customer_id = customers.customer_id AND NOT is_deleted
