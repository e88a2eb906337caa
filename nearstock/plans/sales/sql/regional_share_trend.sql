WITH weeks AS (
    SELECT day - dayofweek(day)::INT AS week_start, bu, category, coalesce(sum(units), 0)::BIGINT AS units,
           coalesce(sum(regional_units), 0)::BIGINT AS regional_units,
           coalesce(sum(regional_units), 0) / nullif(sum(units), 0) AS regional_share
    FROM (SELECT *, DATE '1899-12-30' + date_serial AS day FROM sales_day
          WHERE sku <> '' AND date_serial BETWEEN 1 AND 2958465)
    GROUP BY ALL
)
SELECT w.*, w.regional_share - b.regional_share AS share_change
FROM weeks w
LEFT JOIN weeks b
  ON b.week_start = w.week_start - 7 AND b.bu IS NOT DISTINCT FROM w.bu AND b.category IS NOT DISTINCT FROM w.category
