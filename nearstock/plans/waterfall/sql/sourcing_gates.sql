-- uses: sheet_numbers
SELECT brand, vertical, fc,
       coalesce(min(number) FILTER (sheet = 'vendor'), 1) AS vendor_flag,
       coalesce(min(number) FILTER (sheet = 'u2s'), 1) AS u2s_flag
FROM sheet_numbers WHERE sheet IN ('vendor', 'u2s') AND fc <> 'setting'
GROUP BY brand, vertical, fc
