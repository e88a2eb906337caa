-- uses: loss_caps, loss_cascade
WITH pooled AS (
    SELECT sku, fc, sum(c.allocated_units) AS rest_0, max(COLUMNS('_cap$|excluded')), sum(COLUMNS('_loss$|unexplained'))
    FROM loss_caps c JOIN loss_cascade USING (sku, pincode, fc) GROUP BY sku, fc
), stages AS (
    SELECT *, greatest(rest_0 - promise_cap, 0) AS rest_1, greatest(rest_1 - forecast_cap, 0) AS rest_2,
           greatest(rest_2 - ndoh_cap, 0) AS rest_3, CASE WHEN excluded THEN 0 ELSE rest_3 END AS rest_4,
           greatest(rest_4 - adherence_cap, 0) AS rest_5, greatest(rest_5 - lead_time_cap, 0) AS rest_6,
           greatest(rest_6 - greatest(promotion_cap, 0) * share, 0) AS rest_7
    FROM (SELECT *, coalesce(claim / nullif(sum(claim) OVER product, 0), 1 / count(*) OVER product) AS share
          FROM (SELECT *, CASE WHEN rest_0 >= 1e-9 THEN rest_0 ELSE 0 END AS claim FROM pooled)
          WINDOW product AS (PARTITION BY sku))
)
SELECT fc, bucket, sum(reported) AS reported_units, sum(shared) AS shared_units
FROM (SELECT fc,
             unnest(['promise_loss', 'forecast_loss', 'ndoh_loss', 'exclusion_loss', 'adherence_loss', 'lead_time_loss',
                     'promotion_loss', 'unexplained_units']) AS bucket,
             unnest([promise_loss, forecast_loss, ndoh_loss, exclusion_loss, adherence_loss, lead_time_loss,
                     promotion_loss, unexplained_units]) AS reported,
             unnest([rest_0 - rest_1, rest_1 - rest_2, rest_2 - rest_3, rest_3 - rest_4, rest_4 - rest_5,
                     rest_5 - rest_6, rest_6 - rest_7, rest_7]) AS shared
      FROM stages)
GROUP BY fc, bucket
