-- Control totals per year of ordering.
SELECT year(ordered_at)::INT AS _year,
       count(order_id) AS row_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS amount,
       min(ordered_at) AS first_ordered_at, max(ordered_at) AS last_ordered_at
FROM shop_orders
GROUP BY ALL
