-- uses: week_sales
SELECT sku, coalesce(held, 0)::BIGINT AS stock, coalesce(centres, 0) AS stocked_centres,
       coalesce(sold, 0)::BIGINT AS week_units, CASE WHEN sold > 0 THEN 7 * coalesce(held, 0) / sold END AS days_on_hand
FROM (SELECT sku, sum(stock) AS held, count(fc) FILTER (stock > 0) AS centres
      FROM (SELECT sku, fc, sum(stock) AS stock FROM inventory WHERE date_serial = 42889 AND sku <> '' GROUP BY ALL)
      GROUP BY sku)
FULL JOIN (SELECT sku, sum(units) AS sold FROM week_sales GROUP BY sku) USING (sku)
