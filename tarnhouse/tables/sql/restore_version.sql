-- Totals of each version around a restore.
WITH loads AS (
    SELECT *, least(greatest(year(extracted_at) - 2021, 1), 3)::INT AS load_no FROM shop_orders
)
SELECT version::BIGINT AS version,
       count(order_id) AS row_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS amount,
       max(extracted_at) AS last_extracted_at
FROM (VALUES (0, 1, 1), (1, 1, 2), (2, 3, 3), (3, 1, 2), (4, 1, 3)) AS versions(version, low, high)
LEFT JOIN loads ON load_no BETWEEN low AND high
GROUP BY ALL
