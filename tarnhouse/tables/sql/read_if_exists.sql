-- What a filled, an empty and a missing table yield.
WITH targets AS (
    SELECT 'filled' AS target, true AS table_found, count(*) AS row_count,
           count(DISTINCT sku) AS sku_count, 5 AS column_count
    FROM erp_products
    UNION ALL SELECT 'empty', true, 0, 0, 5
    UNION ALL SELECT 'missing', false, NULL, NULL, NULL
)
SELECT * FROM (VALUES ('name'), ('path')) AS routes(route), targets
