-- uses: loss_waterfall
SELECT bu, bu IS NOT NULL AS in_summary, count(*) AS pairs, sum(national_units)::BIGINT AS national_units,
       sum(list_sum(buckets)) AS explained_units, sum(residual) AS residual,
       count(*) FILTER (abs(list_sum(buckets) + residual - national_units) > 1e-6) AS unbalanced_pairs,
       count(*) FILTER (list_min(buckets) < -1e-6) AS negative_pairs,
       sum(if(pincode IN (SELECT pincode FROM geo_dim), 0, national_units))::BIGINT AS unmapped_units
FROM (SELECT bu, pincode, national_units, residual, list_value(*COLUMNS('_loss$')) AS buckets FROM loss_waterfall)
GROUP BY bu
