-- One corrected and standardised record per customer.
WITH customers AS (
    SELECT * FROM crm_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, change_id DESC) = 1
),
fixes AS (
    SELECT * FROM known_errors
    QUALIFY row_number() OVER (PARTITION BY field_name, wrong_value ORDER BY fix_id DESC) = 1
),
spellings AS (
    SELECT strip_accents(lower(trim(spelling, ' '))) AS folded, min(country_code) AS country_code
    FROM (SELECT *, unnest(list_concat([country_code, country_name], aliases)) AS spelling
          FROM countries)
    WHERE trim(spelling, ' ') != ''
    GROUP BY ALL
),
readings AS (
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
corrected AS (
    SELECT customer_id, full_name, signup_on,
           if(email_fix.fix_id IS NULL, email, email_fix.right_value) AS email,
           if(city_fix.fix_id IS NULL, city, city_fix.right_value) AS city,
           if(country_fix.fix_id IS NULL, country, country_fix.right_value) AS country,
           if(segment_fix.fix_id IS NULL, segment, segment_fix.right_value) AS segment
    FROM customers
    LEFT JOIN fixes email_fix ON email_fix.field_name = 'email'
        AND email_fix.wrong_value = email
    LEFT JOIN fixes city_fix ON city_fix.field_name = 'city'
        AND city_fix.wrong_value = city
    LEFT JOIN fixes country_fix ON country_fix.field_name = 'country'
        AND country_fix.wrong_value = country
    LEFT JOIN fixes segment_fix ON segment_fix.field_name = 'segment'
        AND segment_fix.wrong_value = segment
    WHERE NOT is_deleted
)
SELECT customer_id, full_name, if(contains(email, '@'), lower(trim(email, ' ')), NULL) AS email,
       city, country_code, segment, day AS signup_date
FROM corrected
LEFT JOIN spellings ON folded = strip_accents(lower(trim(country, ' ')))
LEFT JOIN dates ON written = signup_on
