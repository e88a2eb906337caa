-- uses: uncancelled_units
SELECT *, order_amount * fulfilment_rows AS reported_amount,
       order_amount * fulfilment_rows - order_amount AS excess_amount
FROM (SELECT order_item_id, shipment_id, count(*) AS fulfilment_rows, count(DISTINCT unit_id) AS units
      FROM uncancelled_units WHERE reserve_date_key >= 20170326 GROUP BY ALL)
JOIN (SELECT order_item_id, shipment_id, count(*) AS order_rows, coalesce(sum(sales_amount), 0) AS order_amount
      FROM order_unit GROUP BY ALL) USING (order_item_id, shipment_id)
WHERE fulfilment_rows >= 2
