-- Customers who signed up or bought in each quarter.
WITH actions AS (
    SELECT event_type, customer_id, date_trunc('quarter', event_time)::DATE AS quarter_start,
           min(quarter_start) OVER (PARTITION BY event_type, customer_id) AS first_quarter
    FROM web_events
    WHERE event_type IN ('signup', 'purchase') AND customer_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT event_type, quarter_start, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (quarter_start = first_quarter) AS first_time_customers
FROM actions
GROUP BY 1, 2
