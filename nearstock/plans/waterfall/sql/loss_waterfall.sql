-- uses: demand_by_destination, structural_losses, loss_cascade, low_depth_products
WITH structural AS (
    SELECT d.*, coalesce(s.serviceability_loss, 0) AS serviceability_loss, coalesce(s.tax_loss, 0) AS tax_loss,
           coalesce(s.u2s_loss, 0) AS u2s_loss, coalesce(s.vendor_loss, 0) AS vendor_loss
    FROM demand_by_destination d LEFT JOIN structural_losses s ON s.sku = d.sku AND s.pincode = d.pincode
), shallow AS (
    SELECT *, CASE WHEN sku IN (SELECT sku FROM low_depth_products)
                   THEN national_units - serviceability_loss - tax_loss - u2s_loss ELSE 0 END AS low_depth_loss
    FROM structural
), buckets AS (
    SELECT s.* REPLACE (CASE WHEN low_depth_loss > 0 THEN 0 ELSE vendor_loss END AS vendor_loss),
           CASE WHEN low_depth_loss > 0 THEN 0 ELSE coalesce(COLUMNS(c.* EXCLUDE (sku, pincode)), 0) END
    FROM shallow s
    LEFT JOIN (SELECT sku, pincode, sum(COLUMNS('_loss$')) FROM loss_cascade GROUP BY sku, pincode) c
      ON c.sku = s.sku AND c.pincode = s.pincode
), labels AS (
    SELECT sku, bu, super_category, category, sub_category, vertical, brand FROM week_sales
    QUALIFY row_number() OVER (
        PARTITION BY sku ORDER BY bu, super_category, category, sub_category, vertical, brand) = 1
)
SELECT b.sku, b.pincode, l.* EXCLUDE (sku), b.* EXCLUDE (sku, pincode),
       greatest(national_units - serviceability_loss - tax_loss - u2s_loss - vendor_loss - low_depth_loss - promise_loss
                - forecast_loss - ndoh_loss - exclusion_loss - adherence_loss - lead_time_loss - promotion_loss,
                0) AS residual
FROM buckets b JOIN labels l ON l.sku = b.sku
