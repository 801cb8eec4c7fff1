-- The ten best sellers per region and quarter.
WITH orders AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
regional AS (
    SELECT orders.*, sales_region FROM orders LEFT JOIN countries ON ship_country = country_code
),
products AS (SELECT DISTINCT * FROM erp_products),
lines AS (
    SELECT order_id, generate_subscripts(order_lines, 1)::INT AS line_no,
           unnest(order_lines, max_depth := 2)
    FROM orders
),
sales AS (
    SELECT sales_region, date_trunc('quarter', ordered_at)::DATE AS quarter_start, sku,
           sum(quantity)::BIGINT AS units, sum(quantity * unit_price::DECIMAL(24, 2)) AS revenue
    FROM regional JOIN lines USING (order_id)
    WHERE ordered_at IS NOT NULL AND sku IS NOT NULL
      AND quantity IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY ALL
)
SELECT sales_region, quarter_start,
       (row_number() OVER (w ORDER BY revenue DESC, sku))::INT AS sales_rank,
       sku, product_name, units, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER w, 0) AS revenue_share
FROM sales LEFT JOIN products USING (sku)
WINDOW w AS (PARTITION BY sales_region, quarter_start)
QUALIFY sales_rank <= 10
