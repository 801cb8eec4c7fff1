-- Keys that children hold and no parent has.
WITH children(relation, missing_key) AS (
    SELECT 'order_customer', customer_id::VARCHAR FROM shop_orders
    UNION ALL SELECT 'line_product', unnest(order_lines).sku FROM shop_orders
    UNION ALL SELECT 'event_order', order_id::VARCHAR FROM web_events
    UNION ALL SELECT 'event_campaign', campaign_id::VARCHAR FROM web_events
),
parents(relation, missing_key) AS (
    SELECT 'order_customer', customer_id::VARCHAR FROM crm_customers
    UNION ALL SELECT 'line_product', sku FROM erp_products
    UNION ALL SELECT 'event_order', order_id::VARCHAR FROM shop_orders
    UNION ALL SELECT 'event_campaign', campaign_id::VARCHAR FROM campaigns
)
SELECT relation, missing_key, count(*) AS orphan_count
FROM children ANTI JOIN parents USING (relation, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
