-- uses: week_sales, service_edges, tax_restrictions, sourcing_gates
SELECT *, tax_flag = 1 AND vendor_flag = 1 AND u2s_flag = 1 AS eligible
FROM (SELECT d.sku, d.pincode, e.fc, l.brand, l.vertical, coalesce(t.tax_flag, 1) AS tax_flag,
             coalesce(g.vendor_flag, 1) AS vendor_flag, coalesce(g.u2s_flag, 1) AS u2s_flag
      FROM (SELECT DISTINCT sku, pincode FROM week_sales) d
      JOIN (SELECT DISTINCT pincode, fc FROM service_edges) e ON e.pincode = d.pincode
      JOIN (SELECT sku, brand, vertical FROM week_sales
            QUALIFY row_number() OVER (PARTITION BY sku ORDER BY brand NULLS LAST, vertical NULLS LAST) = 1) l
        ON l.sku = d.sku
      LEFT JOIN tax_restrictions t ON t.sku = d.sku AND t.fc = e.fc
      LEFT JOIN sourcing_gates g
        ON g.brand IS NOT DISTINCT FROM l.brand AND g.vertical IS NOT DISTINCT FROM l.vertical AND g.fc = e.fc)
