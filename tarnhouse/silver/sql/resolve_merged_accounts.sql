-- Where each account's trail of merges ends.
WITH RECURSIVE orders AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
customers AS (
    SELECT * FROM crm_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, change_id DESC) = 1
),
trails AS (
    SELECT customer_id, customer_id AS at_id, [customer_id] AS seen FROM customers
    UNION ALL
    SELECT trails.customer_id, merged_into, list_append(seen, merged_into)
    FROM trails JOIN customers ON at_id = customers.customer_id
    WHERE NOT list_contains(seen, merged_into)
),
ends AS (
    SELECT trails.customer_id,
           CASE WHEN change_id IS NULL THEN 'dangling'
                WHEN merged_into IS NULL THEN 'resolved' ELSE 'loop' END AS outcome,
           if(outcome = 'resolved', at_id, NULL) AS survivor_id,
           if(outcome = 'resolved', len(seen) - 1, NULL)::INT AS hops
    FROM trails LEFT JOIN customers ON at_id = customers.customer_id
    QUALIFY row_number() OVER (PARTITION BY trails.customer_id ORDER BY len(seen) DESC) = 1
),
placed AS (SELECT customer_id, count(*) AS own FROM orders GROUP BY ALL)
SELECT ends.*,
       if(outcome = 'resolved', sum(coalesce(own, 0)) OVER (PARTITION BY survivor_id), NULL)::BIGINT
           AS survivor_orders
FROM ends LEFT JOIN placed USING (customer_id)
