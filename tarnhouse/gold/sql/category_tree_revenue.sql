-- Sales of each category and of its subtree.
WITH RECURSIVE orders AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
products AS (SELECT DISTINCT * FROM erp_products),
lines AS (
    SELECT order_id, generate_subscripts(order_lines, 1)::INT AS line_no,
           unnest(order_lines, max_depth := 2)
    FROM orders
),
labels AS (
    SELECT *, strip_accents(lower(trim(category_label, ' '))) AS folded FROM product_categories
    QUALIFY row_number() OVER (PARTITION BY folded ORDER BY category_id) = 1
),
subtrees AS (
    SELECT category_id, category_id AS member FROM product_categories
    UNION
    SELECT subtrees.category_id, child.category_id
    FROM subtrees JOIN product_categories AS child ON child.parent_id = member
),
sales AS (
    SELECT order_id, category_id AS member, quantity * unit_price::DECIMAL(24, 2) AS amount
    FROM lines JOIN products USING (sku)
    JOIN labels ON folded = strip_accents(lower(trim(category, ' ')))
)
SELECT category_id, category_label, count(DISTINCT member) AS subtree_size,
       coalesce(sum(if(member = category_id, amount, 0)), 0)::DECIMAL(38, 2) AS own_revenue,
       coalesce(sum(amount), 0)::DECIMAL(38, 2) AS subtree_revenue,
       count(DISTINCT order_id) AS subtree_orders
FROM product_categories JOIN subtrees USING (category_id) LEFT JOIN sales USING (member)
GROUP BY category_id, category_label
