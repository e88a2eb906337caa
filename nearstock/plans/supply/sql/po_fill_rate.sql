SELECT created_at::DATE - dayofweek(created_at)::INT AS week_start, fc, bu, count(*) AS line_count,
       count(*) FILTER (received >= net) AS full_lines, sum(net)::BIGINT AS net_units,
       sum(received)::BIGINT AS received_units, sum(received) / sum(net) AS fill_rate
FROM (SELECT *, coalesce(qty_ordered, 0) - coalesce(qty_cancelled, 0) AS net, coalesce(qty_received, 0) AS received,
             (SELECT min(bu) FROM product_dim p WHERE p.sku = l.sku) AS bu
      FROM po_fact l WHERE line_status IN ('approved', 'completed') AND created_at >= DATE '2016-11-01')
WHERE net > 0
GROUP BY ALL
