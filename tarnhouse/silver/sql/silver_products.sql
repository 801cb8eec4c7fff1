-- One row per article with its approved category.
WITH products AS (SELECT DISTINCT * FROM erp_products),
fixes AS (
    SELECT * FROM known_errors
    QUALIFY row_number() OVER (PARTITION BY field_name, wrong_value ORDER BY fix_id DESC) = 1
),
labels AS (
    SELECT *, strip_accents(lower(trim(category_label, ' '))) AS folded FROM product_categories
    QUALIFY row_number() OVER (PARTITION BY folded ORDER BY category_id) = 1
),
corrected AS (
    SELECT products.*, if(fix_id IS NULL, category, right_value) AS spelling
    FROM products LEFT JOIN fixes ON field_name = 'category' AND wrong_value = category
)
SELECT sku, product_name, list_price, category AS raw_category, category_id, category_label
FROM corrected LEFT JOIN labels ON folded = strip_accents(lower(trim(spelling, ' ')))
