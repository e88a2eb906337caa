-- Order rows with their approval date and the labels of all three dimensions.
SELECT o.*,
       CASE WHEN approve_date_key >= 10000101 THEN try_strptime(approve_date_key::VARCHAR, '%Y%m%d')::DATE END AS day,
       p.bu, p.super_category, p.category, p.vertical, p.cms_vertical,
       g.pincode, g.city, g.state_name, g.geo_zone, g.city_tier, s.is_first_party
FROM order_unit o
LEFT JOIN product_dim p ON p.product_key = o.product_key
LEFT JOIN geo_dim g ON g.geo_key = o.geo_key
LEFT JOIN seller_dim s ON s.seller_key = o.seller_key
