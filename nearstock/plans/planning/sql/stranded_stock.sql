-- uses: week_sales, service_edges
SELECT sku, fc, stock, national_units
FROM (SELECT sku, fc, sum(stock)::BIGINT AS stock FROM inventory WHERE date_serial = 42889 GROUP BY ALL) i
JOIN (SELECT sku, sum(units - regional_units)::BIGINT AS national_units FROM week_sales GROUP BY sku) USING (sku)
WHERE stock > 0 AND national_units > 0 AND fc IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM week_sales s JOIN service_edges e USING (pincode) WHERE s.sku = i.sku AND e.fc = i.fc)
