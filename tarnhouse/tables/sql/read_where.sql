-- Large shipped orders of 2023.
SELECT order_id, revision, ordered_at, customer_id, ship_country, total_amount
FROM shop_orders
WHERE year(ordered_at) = 2023 AND order_status = 'shipped' AND total_amount >= 100
