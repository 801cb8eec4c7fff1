-- Orders of 2023 as known now, and other years as known before 2024.
WITH orders AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
earlier AS (
    SELECT * FROM shop_orders WHERE extracted_at < '2024-01-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
)
SELECT year(ordered_at)::INT AS _year, order_id, revision, order_status, total_amount
FROM (FROM orders WHERE year(ordered_at) = 2023
      UNION ALL
      FROM earlier WHERE year(ordered_at) IS DISTINCT FROM 2023)
