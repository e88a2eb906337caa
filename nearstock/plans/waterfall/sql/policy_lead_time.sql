-- uses: sheet_numbers, week_sales
SELECT c.sku, c.fc,
       CASE WHEN c.number IS NULL THEN 7 WHEN c.number = 0 THEN f.number ELSE c.number END AS lead_days,
       CASE WHEN c.number IS NULL THEN 'default' WHEN c.number = 0 THEN 'floor' ELSE 'sheet' END AS origin
FROM (SELECT sku, fc, min(number) AS number FROM sheet_numbers
      WHERE sheet = 'lead_time' AND fc <> 'setting' AND sku IS NOT NULL GROUP BY sku, fc) c
LEFT JOIN (SELECT sku, min(category) AS category FROM week_sales GROUP BY sku) s ON s.sku = c.sku
LEFT JOIN (SELECT category, min(number) AS number FROM sheet_numbers
           WHERE sheet = 'lead_floor' AND fc = 'setting' GROUP BY category) f ON f.category = s.category
