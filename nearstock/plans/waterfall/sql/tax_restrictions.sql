-- uses: sheet_numbers, week_sales
SELECT sku, fc, min(number) AS tax_flag
FROM sheet_numbers
WHERE sheet = 'tax' AND fc <> 'setting' AND sku IN (SELECT sku FROM week_sales)
GROUP BY sku, fc HAVING min(number) <> 1
