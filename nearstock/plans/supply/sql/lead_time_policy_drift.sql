-- uses: dated_po_lines, policy_lead_time
SELECT sku, fc, lead_days, count(*) AS line_count, count(*) FILTER (updated - initiated > lead_days) AS late_lines,
       median(updated - initiated) AS median_days, median(updated - initiated) - lead_days AS drift_days
FROM dated_po_lines JOIN policy_lead_time USING (sku, fc)
WHERE line_status = 'completed' AND created_at >= DATE '2016-11-01' AND updated >= initiated AND lead_days IS NOT NULL
GROUP BY sku, fc, lead_days
