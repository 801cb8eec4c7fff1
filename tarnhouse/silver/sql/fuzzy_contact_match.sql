-- Contacts and customers of one city whose names are at most two edits apart.
WITH customers AS (
    SELECT * FROM crm_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, change_id DESC) = 1
),
people AS (
    SELECT contact_id, NULL AS customer_id, concat(given_name, family_name) AS name, postal.city
    FROM helpdesk_contacts
    UNION ALL
    SELECT NULL, customer_id, full_name, city FROM customers
),
simple AS (
    SELECT contact_id, customer_id,
           regexp_replace(lower(strip_accents(name)), '[^a-z]', '', 'g') AS name,
           regexp_replace(lower(strip_accents(city)), '[^a-z]', '', 'g') AS city
    FROM people
)
SELECT a.contact_id, b.customer_id, levenshtein(a.name, b.name)::INT AS name_distance
FROM simple AS a JOIN simple AS b USING (city)
WHERE a.contact_id IS NOT NULL AND b.customer_id IS NOT NULL
  AND city != '' AND a.name != '' AND b.name != '' AND name_distance <= 2
