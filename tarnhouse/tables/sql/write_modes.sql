-- The content of a table after a write in each mode.
WITH loads AS (
    SELECT *, least(greatest(year(extracted_at) - 2021, 1), 3)::INT AS load_no FROM shop_orders
),
cases AS (
    SELECT *, if(existed AND write_mode != 'overwrite', 1, 2) AS low,
           if(existed AND write_mode IN ('ignore', 'error'), 1, 3) AS high
    FROM (VALUES ('name'), ('path')) AS routes(route),
         (VALUES ('append'), ('overwrite'), ('ignore'), ('error')) AS modes(write_mode),
         (VALUES (true), (false)) AS targets(existed)
)
SELECT route, write_mode, existed, existed AND write_mode = 'error' AS refused,
       count(order_id) AS row_count, coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS amount
FROM cases LEFT JOIN loads ON load_no BETWEEN low AND high
GROUP BY ALL
