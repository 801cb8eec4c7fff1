-- Customer rows after the stewards' fixes.
WITH fixes AS (
    SELECT * FROM known_errors
    QUALIFY row_number() OVER (PARTITION BY field_name, wrong_value ORDER BY fix_id DESC) = 1
)
SELECT change_id,
       if(email_fix.fix_id IS NULL, email, email_fix.right_value) AS email,
       if(phone_fix.fix_id IS NULL, phone, phone_fix.right_value) AS phone,
       if(city_fix.fix_id IS NULL, city, city_fix.right_value) AS city,
       if(country_fix.fix_id IS NULL, country, country_fix.right_value) AS country,
       if(segment_fix.fix_id IS NULL, segment, segment_fix.right_value) AS segment,
       list_count([email_fix.fix_id, phone_fix.fix_id, city_fix.fix_id, country_fix.fix_id,
                   segment_fix.fix_id])::INT AS fixes_applied
FROM crm_customers
LEFT JOIN fixes email_fix ON email_fix.field_name = 'email'
    AND email_fix.wrong_value = email
LEFT JOIN fixes phone_fix ON phone_fix.field_name = 'phone'
    AND phone_fix.wrong_value = phone
LEFT JOIN fixes city_fix ON city_fix.field_name = 'city'
    AND city_fix.wrong_value = city
LEFT JOIN fixes country_fix ON country_fix.field_name = 'country'
    AND country_fix.wrong_value = country
LEFT JOIN fixes segment_fix ON segment_fix.field_name = 'segment'
    AND segment_fix.wrong_value = segment
