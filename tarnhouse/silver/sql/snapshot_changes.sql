-- Stock positions that differ from the snapshot before.
WITH stock AS (SELECT DISTINCT * FROM stock_extracts WHERE env = 'prod'),
positions AS (
    SELECT snapshot_date, sku, depot, coalesce(sum(on_hand), 0)::BIGINT AS units
    FROM stock GROUP BY ALL
),
grid AS (
    SELECT dates.*, places.*, units AS new_units,
           lag(units) OVER (PARTITION BY places ORDER BY dates.snapshot_date) AS old_units
    FROM (SELECT DISTINCT snapshot_date FROM positions) AS dates
    JOIN (SELECT DISTINCT sku, depot FROM positions) AS places ON true
    LEFT JOIN positions ON positions.snapshot_date = dates.snapshot_date
        AND positions.sku = places.sku AND positions.depot IS NOT DISTINCT FROM places.depot
)
SELECT snapshot_date, sku, depot,
       CASE WHEN old_units IS NULL THEN 'added'
            WHEN new_units IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       old_units, new_units
FROM grid WHERE old_units IS DISTINCT FROM new_units
