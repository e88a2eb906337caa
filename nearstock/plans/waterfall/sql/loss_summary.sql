-- uses: loss_waterfall
SELECT DATE '2017-05-28' AS week_start, bu,
       sum(COLUMNS('^(regional|national|serviceability|tax|u2s|vendor|low_depth)_'))::BIGINT,
       sum(COLUMNS('^(promise|forecast|ndoh|exclusion|adherence|lead_time|promotion|residual)'))
FROM loss_waterfall WHERE bu IS NOT NULL GROUP BY bu
