-- uses: dated_orders
SELECT DATE '2017-03-01' + (approve_max_date_key - 20170301) AS approve_date, bu, unit_status, city, state_name,
       geo_zone, city_tier, sum(quantity)::BIGINT AS units, sum(sales_amount) AS gmv,
       sum(sla * quantity) / nullif(sum(quantity), 0) AS avg_sla, sum(rvp_qty)::BIGINT AS rvp_qty,
       sum(rvp_val) AS rvp_val, sum(order_qty)::BIGINT AS rvp_order_qty, sum(order_val) AS rvp_order_val
FROM dated_orders LEFT JOIN return_fact USING (order_item_id)
WHERE approve_max_date_key BETWEEN 20170301 AND 20170331 AND item_type = 'physical'
  AND unit_status NOT IN ('created', 'on_hold') AND COLUMNS('^is_(replacement|exchange|duplicate|freebie)$') = 0
GROUP BY ALL
