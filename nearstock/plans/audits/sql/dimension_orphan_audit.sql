WITH links(link, table_name, column_name) AS (
    VALUES (1, 'order_unit', 'product_key'), (2, 'order_unit', 'seller_key'), (3, 'order_unit', 'geo_key'),
           (4, 'fulfilment_unit', 'product_key'), (5, 'fulfilment_unit', 'seller_key'),
           (6, 'fulfilment_unit', 'geo_key'), (7, 'return_fact', 'order_item_id'),
           (8, 'sales_day', 'sku'), (9, 'sales_day', 'pincode')
), pointers(link, pointer, found) AS (
    SELECT 1, product_key::VARCHAR, product_key IN (SELECT product_key FROM product_dim) FROM order_unit
    UNION ALL SELECT 2, seller_key::VARCHAR, seller_key IN (SELECT seller_key FROM seller_dim) FROM order_unit
    UNION ALL SELECT 3, geo_key::VARCHAR, geo_key IN (SELECT geo_key FROM geo_dim) FROM order_unit
    UNION ALL SELECT 4, product_key::VARCHAR, product_key IN (SELECT product_key FROM product_dim) FROM fulfilment_unit
    UNION ALL SELECT 5, seller_key::VARCHAR, seller_key IN (SELECT seller_key FROM seller_dim) FROM fulfilment_unit
    UNION ALL SELECT 6, geo_key::VARCHAR, geo_key IN (SELECT geo_key FROM geo_dim) FROM fulfilment_unit
    UNION ALL SELECT 7, order_item_id::VARCHAR, order_item_id IN (SELECT order_item_id FROM order_unit) FROM return_fact
    UNION ALL SELECT 8, sku, sku IN (SELECT sku FROM product_dim) FROM sales_day
    UNION ALL SELECT 9, pincode, pincode IN (SELECT pincode FROM geo_dim) FROM sales_day
)
SELECT table_name, column_name, count(p.link) AS row_count, count(p.link) - count(pointer) AS null_rows,
       count(pointer) FILTER (found IS NOT TRUE) AS orphan_rows,
       count(DISTINCT pointer) FILTER (found IS NOT TRUE) AS orphan_keys
FROM links l LEFT JOIN pointers p ON p.link = l.link
GROUP BY ALL
