-- uses: dated_po_lines
SELECT fc, sku, line_status, initiated_date_key, updated_date_key, sum(qty_ordered)::BIGINT AS qty_ordered,
       sum(qty_received)::BIGINT AS qty_received, (updated - initiated)::INT AS observed_days
FROM dated_po_lines WHERE created_at >= DATE '2016-11-01'
GROUP BY ALL
