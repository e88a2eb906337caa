SELECT *, least(national_units, stock - regional_units) AS excess_units
FROM (SELECT sku, fc, date_serial, coalesce(held, 0)::BIGINT AS stock, coalesce(near, 0)::BIGINT AS regional_units,
             coalesce(far, 0)::BIGINT AS national_units
      FROM (SELECT sku, fc, date_serial, sum(regional_units) AS near, sum(units - regional_units) AS far
            FROM sales_day GROUP BY ALL)
      FULL JOIN (SELECT sku, fc, date_serial, sum(stock) AS held FROM inventory GROUP BY ALL)
          USING (sku, fc, date_serial))
WHERE sku <> '' AND fc IS NOT NULL AND date_serial IS NOT NULL AND excess_units > 0
