-- Sales at every level of time and region.
WITH orders AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
regional AS (
    SELECT orders.*, sales_region FROM orders LEFT JOIN countries ON ship_country = country_code
)
SELECT time_level, region_level,
       date_trunc(nullif(time_level, 'all'), ordered_at)::DATE AS period_start,
       if(region_level = 'region', sales_region, NULL) AS sales_region,
       count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue
FROM regional, (VALUES ('month'), ('quarter'), ('year'), ('all')) AS times(time_level),
     (VALUES ('region'), ('all')) AS regions(region_level)
WHERE ordered_at IS NOT NULL
GROUP BY 1, 2, 3, 4
