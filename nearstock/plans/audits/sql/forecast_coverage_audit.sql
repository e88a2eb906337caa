-- uses: forecast_gap, horizon_forecast, policy_lead_time
SELECT g.fc, CASE WHEN h.sku IS NOT NULL THEN 'matched' WHEN l.sku IS NULL THEN 'no_policy'
                  WHEN lead_days IS NULL THEN 'no_floor' WHEN lead_days > 56 THEN 'beyond_history'
                  ELSE 'no_snapshot_row' END AS coverage,
       count(*) AS products, sum(units)::BIGINT AS units
FROM forecast_gap g
LEFT JOIN horizon_forecast h ON h.sku = g.sku AND h.fc = g.fc
LEFT JOIN policy_lead_time l ON l.sku = g.sku AND l.fc = g.fc
GROUP BY ALL
