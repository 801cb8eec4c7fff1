-- Every event with the year in which it happened.
SELECT event_id, received_at, event_time, visitor_id, event_type, payload,
       year(event_time)::INT AS _year
FROM web_events
