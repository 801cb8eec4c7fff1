-- All contacts, once per route.
SELECT route, contact_id, created_at, family_name, mail, postal IS NOT NULL AS has_postal,
       postal.city AS city
FROM helpdesk_contacts, (VALUES ('name'), ('path')) AS routes(route)
