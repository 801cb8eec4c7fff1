-- The standard country and street of each customer change.
WITH spellings AS (
    SELECT strip_accents(lower(trim(spelling, ' '))) AS folded, min(country_code) AS country_code
    FROM (SELECT *, unnest(list_concat([country_code, country_name], aliases)) AS spelling
          FROM countries)
    WHERE trim(spelling, ' ') != ''
    GROUP BY ALL
),
changes AS (
    SELECT DISTINCT change_id, country,
           -- DuckDB's lower() lacks Unicode's rule for a sigma that ends a word.
           lower(regexp_replace(street, '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS lowered,
           regexp_extract_all(lowered, '[^, \t\r\n\x{A0}]+') AS words
    FROM crm_customers
)
SELECT change_id, country_code, country_name,
       nullif(array_to_string([CASE WHEN word IN ('r', 'r.') THEN 'rue'
                                    WHEN word IN ('av', 'av.') THEN 'avenue'
                                    WHEN word IN ('bd', 'bd.') THEN 'boulevard'
                                    WHEN word IN ('pl', 'pl.') THEN 'place'
                                    ELSE word END FOR word IN words], ' '), '') AS street_norm
FROM changes
LEFT JOIN spellings ON folded = strip_accents(lower(trim(country, ' ')))
LEFT JOIN countries USING (country_code)
