-- uses: dated_orders
SELECT * FROM dated_orders
WHERE is_first_party = 1 AND category_id NOT IN (21651, 21726) AND upper(item_type) = 'PHYSICAL'
  AND unit_status NOT IN ('created', 'cancelled', 'on_hold')
  AND COLUMNS('^is_(pre_order|back_order|exchange|replacement|duplicate|freebie)$') = 0
