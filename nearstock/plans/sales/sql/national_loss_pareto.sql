-- uses: week_sales
SELECT sku, national_units, row_number() OVER ranked AS place,
       (sum(national_units) OVER ranked)::BIGINT AS running_units,
       sum(national_units) OVER ranked / sum(national_units) OVER () AS running_share
FROM (SELECT sku, sum(units - regional_units)::BIGINT AS national_units FROM week_sales GROUP BY sku)
WHERE national_units > 0
WINDOW ranked AS (ORDER BY national_units DESC, sku)
