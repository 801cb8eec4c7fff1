-- The runs in which each order revision arrived and was released.
WITH loads AS (
    SELECT *, least(greatest(year(extracted_at) - 2021, 1), 3)::INT AS load_no FROM shop_orders
),
exports AS (
    SELECT *, least(greatest(year(exported_at) - 2021, 1), 3)::INT AS load_no FROM crm_customers
),
known AS (SELECT customer_id, min(load_no) AS known_from FROM exports GROUP BY ALL)
SELECT DISTINCT order_id, revision, customer_id, load_no AS arrived_run,
       CASE WHEN customer_id IS NULL THEN load_no
            WHEN known_from IS NOT NULL THEN greatest(load_no, known_from) END AS released_run
FROM loads LEFT JOIN known USING (customer_id)
