-- When each order was first seen in each status.
WITH orders AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
sightings AS (
    SELECT order_id,
           min(if(order_status = 'paid', extracted_at, NULL)) AS paid_seen_at,
           min(if(order_status = 'shipped', extracted_at, NULL)) AS shipped_seen_at,
           min(if(order_status = 'cancelled', extracted_at, NULL)) AS cancelled_seen_at,
           min(if(order_status = 'refunded', extracted_at, NULL)) AS refunded_seen_at
    FROM shop_orders
    GROUP BY order_id
)
SELECT order_id, ordered_at, order_status, sightings.* EXCLUDE (order_id),
       (shipped_seen_at::DATE - ordered_at::DATE)::INT AS days_to_ship
FROM orders JOIN sightings USING (order_id)
