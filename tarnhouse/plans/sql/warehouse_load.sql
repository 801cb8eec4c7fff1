-- Gold sales after each run, computed afresh from everything that had arrived by then.
WITH runs(run_no, until) AS (
    VALUES (1, TIMESTAMP '2023-01-01'), (2, TIMESTAMP '2024-01-01'), (3, TIMESTAMP 'infinity')
),
orders AS (
    SELECT * FROM runs JOIN shop_orders ON extracted_at < until
    QUALIFY row_number() OVER (PARTITION BY run_no, order_id ORDER BY revision DESC) = 1
),
customers AS (
    SELECT * FROM runs JOIN crm_customers ON exported_at < until
    QUALIFY row_number() OVER (
        PARTITION BY run_no, customer_id ORDER BY updated_at DESC, change_id DESC) = 1
),
fixes AS (
    SELECT * FROM known_errors WHERE field_name = 'segment'
    QUALIFY row_number() OVER (PARTITION BY wrong_value ORDER BY fix_id DESC) = 1
),
dates AS (
    SELECT DISTINCT shipped_on AS written, trim(shipped_on, ' ') AS t,
           CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d') THEN try_strptime(t, '%Y-%m-%d')
                WHEN regexp_full_match(t, '\d{8}') THEN try_strptime(t, '%Y%m%d')
                WHEN regexp_full_match(t, '\d\d/\d\d/\d{4}')
                THEN coalesce(try_strptime(t, '%d/%m/%Y'), try_strptime(t, '%m/%d/%Y'))
           END::DATE AS day
    FROM shop_orders
)
SELECT o.run_no, date_trunc('month', ordered_at)::DATE AS order_month, sales_region,
       CASE WHEN is_deleted THEN NULL WHEN fix_id IS NULL THEN c.segment ELSE right_value END
           AS segment,
       count(*) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue
FROM orders o
LEFT JOIN customers c ON c.run_no = o.run_no AND c.customer_id = o.customer_id
LEFT JOIN fixes ON wrong_value = c.segment
LEFT JOIN dates ON written = shipped_on
LEFT JOIN countries ON country_code = ship_country
WHERE ordered_at IS NOT NULL
  AND (o.customer_id IS NULL OR c.customer_id IS NOT NULL)
  AND (shipped_on IS NULL OR day >= ordered_at::DATE)
GROUP BY ALL
