-- uses: policy_lead_time, recent_snapshots
SELECT l.sku, l.fc, horizon::INT AS horizon, DATE '2017-05-28' - 7 * horizon::INT AS reco_week,
       coalesce(sum(CASE horizon WHEN 1 THEN forecast_1 WHEN 2 THEN forecast_2 WHEN 3 THEN forecast_3
                                 WHEN 4 THEN forecast_4
                                 ELSE (forecast_1 + forecast_2 + forecast_3 + forecast_4) / 4 END),
                0) AS forecast_units,
       coalesce(sum(qty_generated), 0) AS qty_generated, coalesce(sum(qty_recommended), 0) AS qty_recommended
FROM (SELECT sku, fc, ceil(lead_days / 7) AS horizon FROM policy_lead_time) l
JOIN recent_snapshots r
  ON r.sku = l.sku AND r.fc = l.fc AND r.reco_day - DATE '2017-05-28' + 7 * horizon BETWEEN 0 AND 6
GROUP BY l.sku, l.fc, l.horizon
