-- The people of both systems in one standardised schema.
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
)
SELECT source_system, source_id, nullif(trim(full_name, ' '), '') AS full_name,
       nullif(lower(trim(email, ' ')), '') AS email,
       nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone,
       nullif(trim(city, ' '), '') AS city, nullif(trim(segment, ' '), '') AS segment, recorded_at
FROM records
