-- uses: counted_sales
SELECT bu, super_category, category, vertical, cms_vertical, service_profile, sku,
       ((dayofyear(day) - 1) // 7 + 1)::INT AS week_num, month(day)::INT AS month_num, sum(quantity)::BIGINT AS units,
       sum(sales_amount) AS gmv, sum(quantity * selling_price::DECIMAL(38, 2)) AS fsp_sales
FROM counted_sales WHERE approve_date_key >= 20170301 AND approve_date_key < 20170901
GROUP BY ALL
