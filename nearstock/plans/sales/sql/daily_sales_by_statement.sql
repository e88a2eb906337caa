SELECT approve_date_key, unit_status, count(DISTINCT order_item_id) AS order_items, sum(quantity)::BIGINT AS units,
       sum(sales_amount) AS gmv
FROM order_unit JOIN seller_dim USING (seller_key)
WHERE is_first_party = 1 AND approve_date_key > 20170506 AND approve_date_key <= 20170603
GROUP BY ALL
