-- The first ten mismatching stock rows of each side.
WITH counts AS (
    SELECT sku, depot, snapshot_date, lot_code, on_hand, unit_cost,
           count(*) FILTER (env = 'prod') AS expected_count,
           count(*) FILTER (env = 'test') AS actual_count
    FROM stock_extracts
    GROUP BY ALL
)
SELECT if(expected_count > actual_count, 'expected', 'actual') AS side,
       (row_number() OVER (
           PARTITION BY side
           ORDER BY sku, depot NULLS FIRST, snapshot_date, lot_code NULLS FIRST,
                    on_hand NULLS FIRST, unit_cost NULLS FIRST))::INT AS sample_no,
       sku, depot, snapshot_date, lot_code, on_hand, unit_cost,
       abs(expected_count - actual_count) AS surplus
FROM counts WHERE expected_count != actual_count
QUALIFY sample_no <= 10
