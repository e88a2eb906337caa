-- uses: allocated_loss, promise_excess_inventory, forecast_gap, ndoh_gap
-- uses: po_adherence, po_due_shortfall, promotion_units
SELECT a.sku, a.pincode, a.fc, allocated_units, coalesce(e.excess_units, 0)::DOUBLE AS promise_cap,
       coalesce(f.gap_units, 0) AS forecast_cap, coalesce(n.gap_units, 0) AS ndoh_cap,
       EXISTS (SELECT 1 FROM policy_sheet x WHERE x.sheet = 'exclusion' AND x.sku = a.sku) AS excluded,
       coalesce(h.shortfall_units, 0) AS adherence_cap, coalesce(d.shortfall_units, 0)::DOUBLE AS lead_time_cap,
       coalesce(o.offer_units, 0)::DOUBLE AS promotion_cap
FROM allocated_loss a
LEFT JOIN promise_excess_inventory e ON e.sku = a.sku AND e.fc = a.fc
LEFT JOIN forecast_gap f ON f.sku = a.sku AND f.fc = a.fc
LEFT JOIN ndoh_gap n ON n.sku = a.sku AND n.fc = a.fc
LEFT JOIN po_adherence h ON h.sku = a.sku AND h.fc = a.fc
LEFT JOIN po_due_shortfall d ON d.sku = a.sku AND d.fc = a.fc
LEFT JOIN promotion_units o ON o.sku = a.sku
