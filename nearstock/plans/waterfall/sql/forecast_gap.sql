-- uses: week_sales, horizon_forecast
SELECT sku, fc, units, coalesce(h.forecast_units, 0) AS forecast_units,
       CASE WHEN units - coalesce(h.forecast_units, 0) < 1e-9 THEN 0
            ELSE units - coalesce(h.forecast_units, 0) END AS gap_units
FROM (SELECT sku, fc, coalesce(sum(units), 0)::BIGINT AS units FROM week_sales GROUP BY sku, fc)
LEFT JOIN horizon_forecast h USING (sku, fc)
