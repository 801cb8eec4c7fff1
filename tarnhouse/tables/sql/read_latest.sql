-- The rows of three reads, each pinned to its version.
WITH loads AS (
    SELECT *, least(greatest(year(extracted_at) - 2021, 1), 3)::INT AS load_no FROM shop_orders
)
SELECT read_no, order_id, revision, extracted_at, total_amount
FROM (VALUES (1, 1), (2, 1), (2, 2), (3, 3)) AS pinned(read_no, load_no)
JOIN loads USING (load_no)
