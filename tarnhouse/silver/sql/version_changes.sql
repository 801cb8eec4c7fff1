-- What changed about the customers since the end of 2023.
WITH customers AS (
    SELECT * FROM crm_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, change_id DESC) = 1
),
earlier AS (
    SELECT * FROM crm_customers WHERE exported_at < '2024-01-01'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, change_id DESC) = 1
)
SELECT customer_id,
       CASE WHEN a.change_id IS NULL THEN 'insert'
            WHEN b.change_id IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
       a.email AS old_email, a.city AS old_city, a.segment AS old_segment,
       b.email AS new_email, b.city AS new_city, b.segment AS new_segment
FROM (FROM earlier WHERE NOT is_deleted) AS a
FULL JOIN (FROM customers WHERE NOT is_deleted) AS b USING (customer_id)
WHERE change_kind != 'update'
   OR [a.email, a.city, a.segment] IS DISTINCT FROM [b.email, b.city, b.segment]
