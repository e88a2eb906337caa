SELECT sku, fc, count(*) AS line_count, count(qty_ordered + qty_received) AS complete_lines,
       if(bool_or(qty_ordered IS NULL), NULL, sum(qty_ordered))::BIGINT AS ordered_strict,
       if(bool_or(qty_received IS NULL), NULL, sum(qty_received))::BIGINT AS received_strict,
       coalesce(sum(qty_received), 0)::BIGINT AS received_known,
       coalesce(sum(qty_ordered) FILTER (qty_received IS NOT NULL), 0)::BIGINT AS ordered_complete,
       coalesce(sum(qty_received) FILTER (qty_ordered IS NOT NULL), 0)::BIGINT AS received_complete
FROM po_fact GROUP BY sku, fc
