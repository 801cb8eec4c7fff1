-- Totals per status in each version of a table.
WITH loads AS (
    SELECT *, least(greatest(year(extracted_at) - 2021, 1), 3)::INT AS load_no FROM shop_orders
)
SELECT asked_by, version::BIGINT AS version, order_status,
       count(order_id) AS row_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS amount
FROM (VALUES (0, 1), (1, 1), (1, 2), (2, 3)) AS versions(version, load_no)
JOIN loads USING (load_no), (VALUES ('version'), ('time')) AS ways(asked_by)
GROUP BY ALL
