-- Revenue per month and country after each yearly load.
WITH loads AS (
    SELECT *, least(greatest(year(extracted_at) - 2021, 1), 3)::INT AS load_no FROM shop_orders
),
so_far AS (
    SELECT * FROM loads JOIN (VALUES (1), (2), (3)) AS refreshes(refresh_no) ON load_no <= refresh_no
    QUALIFY row_number() OVER (PARTITION BY refresh_no, order_id ORDER BY revision DESC) = 1
)
SELECT refresh_no, date_trunc('month', ordered_at)::DATE AS order_month, ship_country,
       count(*) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue
FROM so_far
GROUP BY ALL
