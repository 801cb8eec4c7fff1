-- Periods of equal segment after each yearly batch of changes.
WITH exports AS (
    SELECT *, least(greatest(year(exported_at) - 2021, 1), 3)::INT AS load_no FROM crm_customers
),
so_far AS (
    SELECT * FROM exports JOIN (VALUES (1), (2), (3)) AS batches(batch_no) ON load_no <= batch_no
),
states AS (
    SELECT * FROM so_far
    QUALIFY row_number() OVER (
        PARTITION BY batch_no, customer_id, updated_at ORDER BY change_id DESC) = 1
),
starts AS (
    SELECT * FROM states
    QUALIFY [segment] IS DISTINCT FROM
        lag([segment]) OVER (PARTITION BY batch_no, customer_id ORDER BY updated_at)
)
SELECT batch_no, customer_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY batch_no, customer_id ORDER BY updated_at) AS valid_to,
       segment
FROM starts
