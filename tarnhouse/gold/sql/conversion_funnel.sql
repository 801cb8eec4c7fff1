-- Visitors per campaign who reach each step in order.
WITH timed AS (FROM web_events WHERE visitor_id IS NOT NULL AND event_time IS NOT NULL),
with_view AS (
    SELECT *, bool_or(event_type = 'view') OVER (
        PARTITION BY campaign_id, visitor_id ORDER BY event_time, event_id) AS has_view
    FROM timed
),
with_cart AS (
    SELECT *, bool_or(event_type = 'cart' AND has_view) OVER (
        PARTITION BY campaign_id, visitor_id ORDER BY event_time, event_id) AS has_cart
    FROM with_view
),
with_checkout AS (
    SELECT *, bool_or(event_type = 'checkout' AND has_cart) OVER (
        PARTITION BY campaign_id, visitor_id ORDER BY event_time, event_id) AS has_checkout
    FROM with_cart
),
with_purchase AS (
    SELECT *, bool_or(event_type = 'purchase' AND has_checkout) OVER (
        PARTITION BY campaign_id, visitor_id ORDER BY event_time, event_id) AS has_purchase
    FROM with_checkout
)
SELECT campaign_id, count(DISTINCT visitor_id) AS visitors,
       count(DISTINCT visitor_id) FILTER (has_view) AS viewed,
       count(DISTINCT visitor_id) FILTER (has_cart) AS carted,
       count(DISTINCT visitor_id) FILTER (has_checkout) AS checked_out,
       count(DISTINCT visitor_id) FILTER (has_purchase) AS purchased
FROM with_purchase
GROUP BY campaign_id
