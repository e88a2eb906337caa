-- Fulfilment rows that are no cancellation, with their date and the labels of all dimensions.
SELECT f.*,
       CASE WHEN reserve_date_key >= 10000101 THEN try_strptime(reserve_date_key::VARCHAR, '%Y%m%d')::DATE END AS day,
       p.sku, p.bu, p.super_category, p.category, p.sub_category, p.vertical, p.brand, p.title,
       g.pincode, g.geo_zone AS dest_zone, s.is_first_party,
       (SELECT min(h.geo_zone) FROM geo_dim h WHERE h.hosted_fc = f.fc) AS source_zone
FROM fulfilment_unit f
LEFT JOIN product_dim p ON p.product_key = f.product_key
LEFT JOIN geo_dim g ON g.geo_key = f.geo_key
LEFT JOIN seller_dim s ON s.seller_key = f.seller_key
WHERE f.unit_status NOT IN ('customer_cancelled', 'seller_cancelled', 'warehouse_cancellation_requested',
                            'procurement_cancellation_requested')
