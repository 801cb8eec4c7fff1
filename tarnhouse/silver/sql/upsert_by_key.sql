-- The customers after each yearly batch of changes.
WITH exports AS (
    SELECT *, least(greatest(year(exported_at) - 2021, 1), 3)::INT AS load_no FROM crm_customers
),
so_far AS (
    SELECT * FROM exports JOIN (VALUES (1), (2), (3)) AS batches(batch_no) ON load_no <= batch_no
)
SELECT batch_no, customer_id, change_id, updated_at, email, city, segment
FROM so_far
QUALIFY NOT is_deleted AND row_number() OVER (
    PARTITION BY batch_no, customer_id ORDER BY updated_at DESC, change_id DESC) = 1
