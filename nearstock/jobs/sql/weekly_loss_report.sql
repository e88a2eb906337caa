-- uses: loss_waterfall, pincode_serviceability
SELECT DATE '2017-05-28' AS week_start, w.*,
       (SELECT min(title) FROM product_dim p WHERE p.sku = w.sku) AS title,
       (SELECT min(geo_zone) FROM geo_dim g WHERE g.pincode = w.pincode) AS geo_zone, s.serving_centres
FROM loss_waterfall w LEFT JOIN pincode_serviceability s ON s.pincode = w.pincode
