SELECT DATE '1899-12-30' + date_serial AS sale_date, bu, fc, coalesce(sum(units), 0)::BIGINT AS units,
       coalesce(sum(regional_units), 0)::BIGINT AS regional_units,
       coalesce(sum(units - regional_units), 0)::BIGINT AS national_units,
       coalesce(sum(regional_units), 0) / nullif(sum(units), 0) AS regional_share
FROM sales_day WHERE sku <> '' AND date_serial BETWEEN 1 AND 2958465
GROUP BY ALL
