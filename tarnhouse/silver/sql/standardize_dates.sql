-- The carrier's written dates as dates.
WITH readings AS (
    SELECT DISTINCT shipped_on AS written, trim(shipped_on, ' ') AS t,
           if(regexp_full_match(t, '\d{4}-\d\d-\d\d'),
              try_strptime(t, '%Y-%m-%d'), NULL) AS iso,
           if(regexp_full_match(t, '\d\d/\d\d/\d{4}'),
              try_strptime(t, '%d/%m/%Y'), NULL) AS day_first,
           if(regexp_full_match(t, '\d\d/\d\d/\d{4}'),
              try_strptime(t, '%m/%d/%Y'), NULL) AS month_first,
           if(regexp_full_match(t, '\d{8}'),
              try_strptime(t, '%Y%m%d'), NULL) AS compact
    FROM shop_orders
),
dates AS (
    SELECT *, coalesce(iso, day_first, month_first, compact)::DATE AS day
    FROM readings WHERE year(day) >= 1
)
SELECT DISTINCT order_id, revision, shipped_on, day AS ship_date,
       CASE day WHEN iso THEN 'yyyy-MM-dd' WHEN day_first THEN 'dd/MM/yyyy'
                WHEN month_first THEN 'MM/dd/yyyy' WHEN compact THEN 'yyyyMMdd' END AS matched_format
FROM shop_orders LEFT JOIN dates ON written = shipped_on
