-- The format rules that each customer row fails.
WITH readings AS (
    SELECT DISTINCT signup_on AS written, trim(signup_on, ' ') AS t,
           if(regexp_full_match(t, '\d{4}-\d\d-\d\d'),
              try_strptime(t, '%Y-%m-%d'), NULL) AS iso,
           if(regexp_full_match(t, '\d\d/\d\d/\d{4}'),
              try_strptime(t, '%d/%m/%Y'), NULL) AS day_first,
           if(regexp_full_match(t, '\d\d/\d\d/\d{4}'),
              try_strptime(t, '%m/%d/%Y'), NULL) AS month_first,
           if(regexp_full_match(t, '\d{8}'),
              try_strptime(t, '%Y%m%d'), NULL) AS compact
    FROM crm_customers
),
dates AS (
    SELECT *, coalesce(iso, day_first, month_first, compact)::DATE AS day
    FROM readings WHERE year(day) >= 1
),
checked AS (
    SELECT change_id, customer_id,
           concat_ws(',', if(contains(email, '@'), NULL, 'email_has_at'),
                     if(day IS NOT NULL, NULL, 'signup_readable'),
                     if(day <= updated_at::DATE, NULL, 'signup_coherent')) AS failed
    FROM crm_customers LEFT JOIN dates ON written = signup_on
)
SELECT change_id, customer_id, failed = '' AS is_valid, nullif(failed, '') AS failed_rules
FROM checked
