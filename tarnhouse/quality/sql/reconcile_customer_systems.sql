-- The shop's and the CRM's view of each customer.
WITH orders AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
customers AS (
    SELECT * FROM crm_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, change_id DESC) = 1
),
shop AS (
    SELECT * FROM orders WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY ordered_at DESC NULLS LAST, order_id DESC) = 1
)
SELECT customer_id,
       CASE WHEN change_id IS NULL THEN 'shop_only'
            WHEN order_id IS NULL THEN 'crm_only' ELSE 'both' END AS presence,
       customer_email AS shop_email, email AS crm_email,
       if(presence = 'both', lower(trim(customer_name, ' '))
           IS NOT DISTINCT FROM lower(trim(full_name, ' ')), NULL) AS same_name,
       if(presence = 'both', lower(trim(customer_email, ' '))
           IS NOT DISTINCT FROM lower(trim(email, ' ')), NULL) AS same_email
FROM shop FULL JOIN (FROM customers WHERE NOT is_deleted) USING (customer_id)
