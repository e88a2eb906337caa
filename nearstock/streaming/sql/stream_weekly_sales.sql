-- uses: counted_sales
SELECT day - dayofweek(day)::INT AS week_start, bu, category, sum(quantity)::BIGINT AS units, sum(sales_amount) AS gmv
FROM counted_sales WHERE day IS NOT NULL
GROUP BY ALL
