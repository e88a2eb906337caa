-- uses: loss_caps, loss_cascade
SELECT cause, sku, if(cause = 'promotion', NULL, fc) AS fc, max(cap) AS cap_units, sum(loss) AS attributed_units,
       sum(loss) - max(cap) AS overrun_units
FROM (SELECT sku, fc, unnest(['promise', 'forecast', 'ndoh', 'adherence', 'lead_time', 'promotion']) AS cause,
             unnest([promise_cap, forecast_cap, ndoh_cap, adherence_cap, lead_time_cap, promotion_cap]) AS cap,
             unnest([promise_loss, forecast_loss, ndoh_loss, adherence_loss, lead_time_loss, promotion_loss]) AS loss
      FROM loss_caps JOIN loss_cascade USING (sku, pincode, fc))
GROUP BY 1, 2, 3 HAVING max(cap) > 0 AND sum(loss) - max(cap) > 1e-6
