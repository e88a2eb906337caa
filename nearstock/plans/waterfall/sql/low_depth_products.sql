-- uses: trailing_sales_depth, sheet_numbers
SELECT d.*, m.min_units
FROM trailing_sales_depth d
JOIN (SELECT category, min(number) AS min_units FROM sheet_numbers
      WHERE sheet = 'min_depth' AND fc = 'setting' GROUP BY category) m ON m.category IS NOT DISTINCT FROM d.category
WHERE d.units < m.min_units
