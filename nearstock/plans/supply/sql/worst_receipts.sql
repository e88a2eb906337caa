SELECT sku, fc, count(*) AS line_count, arg_max(receipt, length(receipt)) AS worst_receipt
FROM (SELECT sku, fc, CASE WHEN qty_ordered IS NULL OR qty_received IS NULL THEN 'unknown'
                           WHEN qty_received >= qty_ordered THEN 'filled'
                           WHEN qty_received > 0 THEN 'partly_filled'
                           ELSE 'nothing_received' END AS receipt
      FROM po_fact WHERE line_status IN ('approved', 'completed'))
GROUP BY sku, fc
