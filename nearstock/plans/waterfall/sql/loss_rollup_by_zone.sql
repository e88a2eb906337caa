-- uses: loss_waterfall
SELECT (3 - grouping(geo_zone) - grouping(bu) - grouping(category))::INT AS depth, geo_zone, bu, category,
       sum(COLUMNS('^(regional|national|serviceability|tax|u2s|vendor|low_depth)_'))::BIGINT,
       sum(COLUMNS('^(promise|forecast|ndoh|exclusion|adherence|lead_time|promotion|residual)'))
FROM loss_waterfall LEFT JOIN (SELECT pincode, min(geo_zone) AS geo_zone FROM geo_dim GROUP BY pincode) USING (pincode)
GROUP BY ROLLUP (geo_zone, bu, category)
