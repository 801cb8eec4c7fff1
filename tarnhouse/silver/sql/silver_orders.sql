-- Current orders with their ship date and reason for rejection.
WITH orders AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
readings AS (
    SELECT DISTINCT shipped_on AS written, trim(shipped_on, ' ') AS t,
           if(regexp_full_match(t, '\d{4}-\d\d-\d\d'),
              try_strptime(t, '%Y-%m-%d'), NULL) AS iso,
           if(regexp_full_match(t, '\d\d/\d\d/\d{4}'),
              try_strptime(t, '%d/%m/%Y'), NULL) AS day_first,
           if(regexp_full_match(t, '\d\d/\d\d/\d{4}'),
              try_strptime(t, '%m/%d/%Y'), NULL) AS month_first,
           if(regexp_full_match(t, '\d{8}'),
              try_strptime(t, '%Y%m%d'), NULL) AS compact
    FROM shop_orders
),
dates AS (
    SELECT *, coalesce(iso, day_first, month_first, compact)::DATE AS day
    FROM readings WHERE year(day) >= 1
)
SELECT order_id, revision, customer_id, ordered_at, total_amount, day AS ship_date,
       CASE WHEN ordered_at IS NULL THEN 'no_order_date'
            WHEN shipped_on IS NOT NULL AND day IS NULL THEN 'bad_ship_date'
            WHEN day < ordered_at::DATE THEN 'shipped_before_order'
            WHEN customer_id IS NOT NULL
                 AND customer_id NOT IN (SELECT customer_id FROM crm_customers)
                 THEN 'unknown_customer' END AS reject_reason
FROM orders LEFT JOIN dates ON written = shipped_on
