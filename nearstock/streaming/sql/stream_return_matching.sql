SELECT o.order_item_id, shipment_id, quantity, o.loaded_at AS order_loaded_at,
       if(r.order_item_id IS NULL, 'rto', 'rvp') AS kind, rvp_qty, rvp_val, r.loaded_at AS pickup_loaded_at
FROM order_unit o
LEFT JOIN return_fact r
  ON r.order_item_id = o.order_item_id
 AND r.loaded_at BETWEEN o.loaded_at - INTERVAL 30 DAY AND o.loaded_at + INTERVAL 60 DAY
WHERE unit_status = 'returned'
