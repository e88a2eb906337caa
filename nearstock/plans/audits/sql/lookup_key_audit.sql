SELECT lookup_name, key_1, key_2, count(*) AS row_count, count(DISTINCT variant) AS variants
FROM (SELECT 'product_dim' AS lookup_name, sku AS key_1, NULL AS key_2, dense_rank() OVER (ORDER BY p) AS variant
      FROM (SELECT * EXCLUDE (product_key) FROM product_dim) p
      UNION ALL
      SELECT 'geo_dim', pincode, NULL, dense_rank() OVER (ORDER BY g) FROM (SELECT * EXCLUDE (geo_key) FROM geo_dim) g
      UNION ALL
      SELECT sheet, sku, NULL, dense_rank() OVER (ORDER BY s) FROM policy_sheet s
      WHERE sheet IN ('tax', 'lead_time', 'exclusion')
      UNION ALL
      SELECT sheet, brand, vertical, dense_rank() OVER (ORDER BY s) FROM policy_sheet s WHERE sheet IN ('vendor', 'u2s')
      UNION ALL
      SELECT sheet, category, NULL, dense_rank() OVER (ORDER BY s) FROM policy_sheet s
      WHERE sheet IN ('lead_floor', 'min_depth'))
GROUP BY ALL HAVING count(*) > 1
