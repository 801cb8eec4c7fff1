-- The customer dimension after each yearly run.
WITH loads AS (
    SELECT *, least(greatest(year(extracted_at) - 2021, 1), 3)::INT AS load_no FROM shop_orders
),
exports AS (
    SELECT *, least(greatest(year(exported_at) - 2021, 1), 3)::INT AS load_no FROM crm_customers
),
arrivals AS (
    SELECT customer_id, load_no, updated_at, change_id, full_name, segment FROM exports
    UNION ALL BY NAME
    SELECT customer_id, load_no FROM loads WHERE customer_id IS NOT NULL
)
SELECT run_no, customer_id,
       left(sha256(json_object('customer_id', customer_id)::VARCHAR), 32) AS customer_key,
       full_name, segment, change_id IS NULL AS is_placeholder, min(load_no) OVER w AS first_run
FROM arrivals JOIN (VALUES (1), (2), (3)) AS runs(run_no) ON load_no <= run_no
WINDOW w AS (PARTITION BY run_no, customer_id)
QUALIFY row_number() OVER (w ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1
