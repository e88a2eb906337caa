-- uses: placement_feasibility
SELECT sku, pincode,
       CASE WHEN bool_or(tax_flag = 1 AND u2s_flag = 1 AND vendor_flag = 0) THEN 'vendor'
            WHEN bool_or(tax_flag = 1 AND u2s_flag = 0) THEN 'u2s'
            WHEN bool_or(tax_flag = 0) THEN 'tax'
            ELSE 'none' END AS reason,
       count(*) AS centre_count
FROM placement_feasibility GROUP BY sku, pincode HAVING NOT bool_or(eligible)
