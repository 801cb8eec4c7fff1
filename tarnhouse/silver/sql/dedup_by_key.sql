-- Each visitor's latest event.
SELECT visitor_id, event_id, event_time, event_type, customer_id, page_url,
       count(*) OVER (PARTITION BY visitor_id) AS source_rows
FROM web_events WHERE visitor_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY visitor_id ORDER BY event_time DESC NULLS LAST, event_id DESC) = 1
