-- uses: placement_feasibility, blocking_reason, demand_by_destination
SELECT CASE WHEN tax_flag <> 1 THEN 'tax' WHEN u2s_flag <> 1 THEN 'u2s' ELSE 'vendor' END AS gate, fc,
       count(*) AS pairs, count(DISTINCT sku) AS products, sum(national_units)::BIGINT AS national_units
FROM placement_feasibility JOIN blocking_reason USING (sku, pincode) JOIN demand_by_destination USING (sku, pincode)
WHERE national_units > 0 AND (tax_flag <> 1)::INT + (u2s_flag <> 1)::INT + (vendor_flag <> 1)::INT = 1
GROUP BY ALL
