-- Current orders whose total is not the sum of their lines.
WITH orders AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
sums AS (
    SELECT order_id, sum(quantity * unit_price::DECIMAL(24, 2)) AS amount
    FROM (SELECT order_id, unnest(order_lines, max_depth := 2) FROM orders)
    GROUP BY order_id
)
SELECT order_id, revision, total_amount, coalesce(amount, 0) AS lines_amount,
       total_amount - lines_amount AS difference
FROM orders LEFT JOIN sums USING (order_id)
WHERE difference != 0
