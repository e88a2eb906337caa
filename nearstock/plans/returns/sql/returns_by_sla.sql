-- uses: returns_by_geography
SELECT *, cancelled_gmv + rto_gmv + rvp_gmv AS total_ret_gmv
FROM (SELECT bu, city_tier, round_even(avg_sla, 0)::BIGINT AS sla,
             sum(if(unit_status <> 'cancelled', units, 0))::BIGINT AS total_units,
             sum(if(unit_status = 'cancelled', units, 0))::BIGINT AS cancelled_units,
             sum(if(unit_status = 'returned', units - rvp_qty, 0))::BIGINT AS rto_units,
             sum(rvp_qty)::BIGINT AS rvp_units,
             sum(if(unit_status <> 'cancelled', gmv, 0)) AS total_gmv,
             sum(if(unit_status = 'cancelled', gmv, 0)) AS cancelled_gmv,
             sum(if(unit_status = 'returned', gmv - rvp_val, 0)) AS rto_gmv,
             sum(rvp_val) AS rvp_gmv
      FROM (SELECT bu, city_tier, unit_status, coalesce(COLUMNS('^(units|gmv|avg_sla|rvp_qty|rvp_val)$'), 0)
            FROM returns_by_geography)
      GROUP BY ALL)
