-- uses: horizon_forecast
SELECT sku, fc, qty_generated, qty_recommended, qty_generated - qty_recommended AS gap_units FROM horizon_forecast
