-- uses: week_sales
SELECT sku, pincode, coalesce(sum(units), 0)::BIGINT AS units,
       coalesce(sum(regional_units), 0)::BIGINT AS regional_units,
       coalesce(sum(units - regional_units), 0)::BIGINT AS national_units
FROM week_sales GROUP BY sku, pincode
