-- uses: policy_lead_time, dated_snapshots
SELECT sku, fc, order_week, sum(qty_ordered - qty_cancelled)::BIGINT AS qty_raised
FROM (SELECT *, created_at::DATE - dayofweek(created_at)::INT AS order_week FROM po_fact) p
JOIN policy_lead_time USING (sku, fc)
WHERE po_status <> 'cancelled' AND created_at >= DATE '2016-11-01'
  AND DATE '2017-05-28' - order_week = 7 * ceil(lead_days / 7)
  AND NOT EXISTS (SELECT 1 FROM dated_snapshots r
                  WHERE r.sku = p.sku AND r.fc = p.fc AND r.reco_day - p.order_week BETWEEN 0 AND 6)
GROUP BY ALL HAVING sum(qty_ordered - qty_cancelled) > 0
