SELECT sku, date_serial, units, if(abs(slope) < 1e-6, 0, slope) AS slope,
       if(abs(fitted) < 1e-6, 0, fitted) AS fitted_units
FROM (SELECT *, CASE WHEN count(*) OVER product > 1 THEN regr_slope(units, date_serial) OVER product END AS slope,
             avg(units) OVER product + coalesce(slope, 0) * (date_serial - avg(date_serial) OVER product) AS fitted
      FROM (SELECT sku, date_serial, coalesce(sum(units), 0)::BIGINT AS units FROM sales_day
            WHERE sku <> '' AND date_serial IS NOT NULL GROUP BY ALL)
      WINDOW product AS (PARTITION BY sku))
