SELECT sku, fc, date_serial, sum(stock)::BIGINT AS stock, max(loaded_at) AS last_loaded_at
FROM (SELECT * FROM inventory WHERE sku <> '' AND fc IS NOT NULL AND stock IS NOT NULL
      QUALIFY date_serial = max(date_serial) OVER (PARTITION BY sku, fc))
GROUP BY ALL
