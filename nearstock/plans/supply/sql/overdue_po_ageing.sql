-- uses: dated_po_lines, policy_lead_time
SELECT fc, CASE WHEN delay <= 6 THEN 'this_week' WHEN delay <= 76 THEN 'within_lookback'
                ELSE 'beyond_lookback' END AS age_band,
       count(*) AS line_count, count(DISTINCT po_id) AS po_count, sum(missing)::BIGINT AS open_units,
       max(delay) AS max_delay_days
FROM (SELECT fc, po_id, coalesce(qty_ordered, 0) - coalesce(qty_received, 0) AS missing,
             DATE '2017-06-03' - initiated - coalesce(lead_days, 7) AS delay
      FROM dated_po_lines LEFT JOIN policy_lead_time USING (sku, fc)
      WHERE line_status = 'approved' AND created_at >= DATE '2016-11-01')
WHERE missing > 0 AND delay > 0
GROUP BY ALL
