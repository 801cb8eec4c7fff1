-- Periods of equal customer state.
WITH states AS (
    SELECT * FROM crm_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY change_id DESC) = 1
),
starts AS (
    SELECT * FROM states
    QUALIFY (segment, city, is_deleted) IS DISTINCT FROM
        lag((segment, city, is_deleted)) OVER (PARTITION BY customer_id ORDER BY updated_at)
)
SELECT customer_id, (row_number() OVER w)::INT AS version_no, segment, city, is_deleted,
       updated_at AS valid_from, lead(updated_at) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
