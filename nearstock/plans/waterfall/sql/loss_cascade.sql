-- uses: loss_caps
-- Each loss is the fall of the remainder at its stage.
SELECT sku, pincode, fc, allocated_units, allocated_units - rest_1 AS promise_loss, rest_1 - rest_2 AS forecast_loss,
       rest_2 - rest_3 AS ndoh_loss, rest_3 - rest_4 AS exclusion_loss, rest_4 - rest_5 AS adherence_loss,
       rest_5 - rest_6 AS lead_time_loss, rest_6 - rest_7 AS promotion_loss, rest_7 AS unexplained_units
FROM (SELECT *, greatest(allocated_units - promise_cap, 0) AS rest_1, greatest(rest_1 - forecast_cap, 0) AS rest_2,
             greatest(rest_2 - ndoh_cap, 0) AS rest_3, CASE WHEN excluded THEN 0 ELSE rest_3 END AS rest_4,
             greatest(rest_4 - adherence_cap, 0) AS rest_5, greatest(rest_5 - lead_time_cap, 0) AS rest_6,
             CASE WHEN promotion_cap > 0 THEN greatest(rest_6 - promotion_cap, 0) ELSE rest_6 END AS rest_7
      FROM loss_caps)
