-- The one label of every spelling of a category.
WITH products AS (SELECT DISTINCT * FROM erp_products),
labels AS (
    SELECT *, strip_accents(lower(trim(category_label, ' '))) AS folded FROM product_categories
    QUALIFY row_number() OVER (PARTITION BY folded ORDER BY category_id) = 1
),
spellings AS (
    SELECT category, strip_accents(lower(trim(category, ' '))) AS folded, count(*) AS product_count
    FROM products WHERE trim(category, ' ') != ''
    GROUP BY ALL
)
SELECT category AS raw_category, product_count,
       coalesce(category_label, trim(first(category) OVER family, ' ')) AS category_label,
       category_id IS NOT NULL AS approved
FROM spellings LEFT JOIN labels USING (folded)
WINDOW family AS (PARTITION BY folded ORDER BY product_count DESC, category)
