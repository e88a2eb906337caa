-- uses: dated_po_lines, policy_lead_time
SELECT sku, fc, coalesce(sum(qty_ordered), 0)::BIGINT AS qty_ordered,
       coalesce(sum(qty_received), 0)::BIGINT AS qty_received,
       greatest(coalesce(sum(qty_ordered), 0) - coalesce(sum(qty_received), 0), 0)::BIGINT AS shortfall_units
FROM (SELECT *, initiated - DATE '2017-05-28' + coalesce(lead_days, 7) AS due
      FROM dated_po_lines LEFT JOIN policy_lead_time USING (sku, fc) WHERE created_at >= DATE '2016-11-01')
WHERE line_status = 'approved' AND due BETWEEN -70 AND 6 OR line_status = 'completed' AND due BETWEEN 0 AND 6
GROUP BY sku, fc
