-- uses: horizon_forecast
SELECT *, greatest(qty_recommended - qty_raised, 0) AS shortfall_units
FROM (SELECT h.sku, h.fc, reco_week, qty_recommended,
             coalesce(sum(qty_ordered - qty_cancelled), 0)::BIGINT AS qty_raised
      FROM horizon_forecast h
      LEFT JOIN (SELECT * FROM po_fact WHERE po_status <> 'cancelled' AND created_at >= DATE '2016-11-01') p
        ON p.sku = h.sku AND p.fc = h.fc AND p.created_at::DATE BETWEEN reco_week AND reco_week + 6
      GROUP BY ALL)
