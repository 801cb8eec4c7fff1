-- Monthly stock per product against that month's sales.
WITH orders AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
lines AS (
    SELECT order_id, generate_subscripts(order_lines, 1)::INT AS line_no,
           unnest(order_lines, max_depth := 2)
    FROM orders
),
stock AS (SELECT DISTINCT * FROM stock_extracts WHERE env = 'prod'),
positions AS (
    SELECT snapshot_date, sku, count(DISTINCT depot) AS depot_count,
           coalesce(sum(on_hand), 0)::BIGINT AS units_on_hand,
           coalesce(sum(on_hand * unit_cost), 0) AS stock_value
    FROM stock GROUP BY ALL
),
sales AS (
    SELECT date_trunc('month', ordered_at) AS sold_in, sku, sum(quantity) AS sold
    FROM orders JOIN lines USING (order_id) GROUP BY ALL
)
SELECT positions.*, coalesce(sold, 0)::BIGINT AS units_sold,
       if(sold > 0, units_on_hand / sold, NULL) AS months_of_cover
FROM positions
LEFT JOIN sales ON positions.sku = sales.sku AND sold_in = date_trunc('month', snapshot_date)
