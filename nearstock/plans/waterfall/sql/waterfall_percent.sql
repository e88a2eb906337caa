-- uses: loss_summary
SELECT bu,
       round_even(100.0 * COLUMNS('^(.*)_(?:units|loss)$') / nullif(regional_units + national_units, 0), 2) AS "\1_pct",
       round_even(100.0 * residual / nullif(regional_units + national_units, 0), 2) AS residual_pct
FROM loss_summary
