-- uses: uncancelled_units
SELECT f.product_key, f.sku, bu, super_category, category, sub_category, vertical, brand, title, f.service_profile,
       movement_type, new_movement_type, f.unit_status,
       CASE WHEN is_first_party = 1 THEN 'Alpha' ELSE 'Non-Alpha' END AS seller_type, fc, source_zone, dest_zone,
       pincode, day AS sales_date, ((dayofyear(day) - 1) // 7 + 1)::INT AS week_num, monthname(day) AS month_name,
       count(DISTINCT unit_id) AS units, sum(o.sales_amount) AS revenue
FROM uncancelled_units f LEFT JOIN order_unit o USING (order_item_id, shipment_id)
WHERE reserve_date_key >= 20170326
GROUP BY ALL
