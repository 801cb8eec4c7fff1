-- Distinct stock rows and their number of copies.
SELECT *, count(*) AS copies FROM stock_extracts GROUP BY ALL
