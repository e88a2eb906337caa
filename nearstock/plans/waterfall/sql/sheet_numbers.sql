-- Every cell of the planning sheets as a number or null. The category settings appear under fc = 'setting'.
SELECT sheet, sku, brand, vertical, category, fc,
       CASE WHEN regexp_full_match(trim(cell, ' '), '-?[0-9]+(\.[0-9]+)?') THEN trim(cell, ' ')::DOUBLE END AS number
FROM policy_sheet UNPIVOT INCLUDE NULLS (cell FOR fc IN (COLUMNS('^(fc[0-9]+|setting)$')))
