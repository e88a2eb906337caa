-- uses: service_edges
SELECT pincode, count(DISTINCT fc)::INT AS centre_count, (35 - count(DISTINCT slot))::INT AS empty_slots,
       count(fc) > 0 AS serviceable, string_agg(DISTINCT fc, ',' ORDER BY fc) AS serving_centres
FROM (SELECT DISTINCT pincode FROM geo_dim) LEFT JOIN service_edges USING (pincode)
GROUP BY pincode
