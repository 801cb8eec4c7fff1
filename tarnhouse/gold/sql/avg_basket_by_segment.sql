-- The average order value per segment.
WITH orders AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
customers AS (
    SELECT * FROM crm_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, change_id DESC) = 1
)
SELECT segment, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
       sum(total_amount) AS revenue, sum(total_amount)::DOUBLE / count(*) AS avg_basket
FROM orders LEFT JOIN customers USING (customer_id)
WHERE total_amount IS NOT NULL
GROUP BY segment
