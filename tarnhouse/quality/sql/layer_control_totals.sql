-- The fate of the raw order rows per extract month.
WITH classed AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY order_id, revision) > 1 THEN 'repeated'
                   WHEN revision < max(revision) OVER (PARTITION BY order_id) THEN 'superseded'
                   WHEN ordered_at IS NULL OR total_amount IS NULL THEN 'rejected'
                   ELSE 'kept' END AS fate
    FROM shop_orders
)
SELECT date_trunc('month', extracted_at)::DATE AS extract_month, count(*) AS raw_rows,
       count(*) FILTER (fate = 'repeated') AS repeated_rows,
       count(*) FILTER (fate = 'superseded') AS superseded_rows,
       count(*) FILTER (fate = 'rejected') AS rejected_rows,
       count(*) FILTER (fate = 'kept') AS kept_rows,
       coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS raw_amount,
       coalesce(sum(if(fate = 'kept', total_amount, 0)), 0)::DECIMAL(38, 2) AS kept_amount
FROM classed
GROUP BY 1
