-- uses: demand_by_destination, pincode_serviceability, blocking_reason
SELECT d.sku, d.pincode, national_units,
       CASE WHEN NOT serviceable THEN national_units ELSE 0 END AS serviceability_loss,
       CASE WHEN reason = 'tax' THEN national_units ELSE 0 END AS tax_loss,
       CASE WHEN reason = 'u2s' THEN national_units ELSE 0 END AS u2s_loss,
       CASE WHEN reason = 'vendor' THEN national_units ELSE 0 END AS vendor_loss
FROM demand_by_destination d
LEFT JOIN pincode_serviceability s ON s.pincode = d.pincode
LEFT JOIN blocking_reason b ON b.sku = d.sku AND b.pincode = d.pincode
WHERE NOT serviceable OR reason IS NOT NULL
