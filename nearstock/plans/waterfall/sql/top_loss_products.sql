-- uses: loss_waterfall
SELECT bu, bucket, row_number() OVER (PARTITION BY bu, bucket ORDER BY loss_units DESC, sku)::INT AS place, sku,
       loss_units
FROM (SELECT bu, bucket, sku, round(sum(amount), 6) AS loss_units
      FROM (UNPIVOT (SELECT bu, sku, COLUMNS('_loss$|residual')::DOUBLE FROM loss_waterfall)
            ON COLUMNS('_loss$|residual') INTO NAME bucket VALUE amount)
      WHERE bu IS NOT NULL GROUP BY ALL)
WHERE loss_units > 0
QUALIFY place <= 10
