-- One best record per email.
WITH customers AS (
    SELECT * FROM crm_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, change_id DESC) = 1
),
records AS (
    SELECT 'crm' AS source_system, customer_id AS source_id, full_name, email, phone, city, segment,
           updated_at AS recorded_at
    FROM customers WHERE NOT is_deleted
    UNION ALL
    SELECT 'helpdesk', contact_id, concat_ws(' ', trim(given_name, ' '), trim(family_name, ' ')),
           mail, tel, postal.city, NULL, created_at
    FROM helpdesk_contacts
),
addressed AS (SELECT * REPLACE (lower(trim(email, ' ')) AS email) FROM records)
SELECT email, min(source_id) FILTER (source_system = 'crm') AS customer_id,
       count(*) FILTER (source_system = 'crm') AS crm_records,
       count(*) FILTER (source_system = 'helpdesk') AS helpdesk_records,
       first(phone ORDER BY source_system, recorded_at DESC, source_id DESC)
           FILTER (trim(phone, ' ') != '') AS phone,
       first(city ORDER BY source_system, recorded_at DESC, source_id DESC)
           FILTER (trim(city, ' ') != '') AS city
FROM addressed
WHERE contains(email, '@')
  AND email NOT IN (SELECT wrong_value FROM known_errors WHERE field_name = 'email')
GROUP BY email
