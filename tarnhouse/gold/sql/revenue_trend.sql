-- Monthly revenue per region against earlier months.
WITH orders AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
regional AS (
    SELECT orders.*, sales_region FROM orders LEFT JOIN countries ON ship_country = country_code
),
dated AS (
    SELECT *, date_trunc('month', ordered_at)::DATE AS order_month
    FROM regional WHERE sales_region IS NOT NULL AND ordered_at IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE
        AS order_month
    FROM dated
),
monthly AS (
    SELECT sales_region, order_month, coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue
    FROM (SELECT DISTINCT sales_region FROM dated) JOIN calendar ON true
    LEFT JOIN dated USING (sales_region, order_month)
    GROUP BY ALL
)
SELECT *, lag(revenue) OVER w AS previous_month_revenue,
       lag(revenue, 12) OVER w AS previous_year_revenue,
       sum(revenue) OVER (PARTITION BY sales_region, year(order_month) ORDER BY order_month)
           AS year_to_date,
       (revenue - previous_year_revenue)::DOUBLE / nullif(previous_year_revenue, 0) AS yearly_growth
FROM monthly
WINDOW w AS (PARTITION BY sales_region ORDER BY order_month)
