-- Runs of hours or days in which a feed delivered nothing.
WITH slots AS (
    SELECT 'orders' AS feed, 'hour' AS unit, date_trunc('hour', modified_at)::TIMESTAMP AS slot
    FROM landing_files
    WHERE file_path GLOB 'source/prod/webshop/orders_v1/*.json' AND octet_length(file_bytes) > 0
    UNION
    SELECT 'tickets', 'day', date_trunc('day', modified_at)::TIMESTAMP
    FROM landing_files
    WHERE file_path GLOB 'source/prod/helpdesk/tickets_v1/*.csv' AND octet_length(file_bytes) > 0
)
SELECT feed, slot + ('1 ' || unit)::INTERVAL AS gap_start,
       lead(slot) OVER (PARTITION BY feed ORDER BY slot) AS gap_end,
       date_diff(unit, gap_start, gap_end) AS missing_slots
FROM slots
QUALIFY missing_slots > 0
