-- Every order revision once, with the run that curated it.
WITH loads AS (
    SELECT *, least(greatest(year(extracted_at) - 2021, 1), 3)::INT AS load_no FROM shop_orders
)
SELECT DISTINCT order_id, revision, extracted_at, ordered_at, total_amount,
       year(ordered_at)::INT AS _year, load_no AS run_no
FROM loads
