WITH targets AS (
    SELECT serial, DATE '1899-12-30' + serial AS week_start, unnest([1, 2, 3, 4]) AS horizon
    FROM (VALUES (42869), (42876), (42883)) weeks(serial)
), predicted AS (
    SELECT week_start, horizon, sku, fc, sum([forecast_1, forecast_2, forecast_3, forecast_4][horizon]) AS forecast
    FROM targets JOIN recommendation ON file_date = week_start - (7 * horizon - 2) GROUP BY ALL
), shipped AS (
    SELECT week_start, horizon, sku, fc, sum(units) AS actual
    FROM targets JOIN sales_day ON date_serial BETWEEN serial AND serial + 6 GROUP BY ALL
)
SELECT *, abs_error / nullif(actual_units, 0) AS error_rate
FROM (SELECT week_start, horizon, fc, count(*) AS products, coalesce(sum(actual), 0)::BIGINT AS actual_units,
             coalesce(sum(forecast), 0) AS forecast_units,
             sum(abs(coalesce(actual, 0) - coalesce(forecast, 0))) AS abs_error
      FROM predicted FULL JOIN shipped USING (week_start, horizon, sku, fc)
      WHERE sku <> '' AND fc IS NOT NULL
      GROUP BY ALL)
