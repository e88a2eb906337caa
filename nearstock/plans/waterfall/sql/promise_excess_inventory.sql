SELECT s.sku, s.fc, sum(least(greatest(coalesce(stock, 0) - regional, 0), shipped_far))::BIGINT AS excess_units
FROM (SELECT sku, fc, date_serial, coalesce(sum(regional_units), 0) AS regional,
             coalesce(sum(units - regional_units), 0) AS shipped_far
      FROM sales_day WHERE date_serial BETWEEN 42883 AND 42889 GROUP BY ALL) s
LEFT JOIN (SELECT sku, fc, date_serial, sum(stock) AS stock FROM inventory GROUP BY ALL) i
  ON i.sku IS NOT DISTINCT FROM s.sku AND i.fc IS NOT DISTINCT FROM s.fc AND i.date_serial = s.date_serial
GROUP BY s.sku, s.fc
