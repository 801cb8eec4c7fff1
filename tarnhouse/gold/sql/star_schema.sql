-- Order lines joined to their four dimensions.
WITH orders AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
customers AS (
    SELECT * FROM crm_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, change_id DESC) = 1
),
products AS (SELECT DISTINCT * FROM erp_products),
lines AS (
    SELECT order_id, generate_subscripts(order_lines, 1)::INT AS line_no,
           unnest(order_lines, max_depth := 2)
    FROM orders
)
SELECT order_id, line_no, ordered_at::DATE AS order_date,
       strftime(ordered_at, '%Y-Q') || quarter(ordered_at) AS order_quarter,
       if(customers.customer_id IS NULL, 'unknown',
          left(sha256(json_object('customer_id', customers.customer_id)::VARCHAR), 32)) AS customer_key,
       customers.customer_id, segment,
       if(products.sku IS NULL, 'unknown',
          left(sha256(json_object('sku', products.sku)::VARCHAR), 32)) AS product_key,
       products.sku, product_name, country_code, sales_region, quantity,
       (quantity * unit_price::DECIMAL(24, 2))::DECIMAL(38, 2) AS amount
FROM orders JOIN lines USING (order_id)
LEFT JOIN customers ON orders.customer_id = customers.customer_id
LEFT JOIN products ON lines.sku = products.sku
LEFT JOIN countries ON ship_country = country_code
