SELECT sku, offer_format, offer_flag, offer_class, month_num, date_key, bu, super_category, category, brand,
       sum(gross_amount) AS gmv, sum(gross_units)::BIGINT AS units, sum(rto_amount) AS rto_gmv,
       sum(rto_units)::BIGINT AS rto_units, sum(rvp_amount) AS rvp_gmv, sum(rvp_units)::BIGINT AS rvp_units
FROM offer_fact WHERE is_first_party = 1 AND week_num = 18
GROUP BY ALL
