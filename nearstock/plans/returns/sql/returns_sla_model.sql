-- uses: returns_by_sla
-- Each point's distance from the mean promise is scaled by the number of points, which keeps the sums exact.
SELECT city_tier, bu, points,
       if(spread = 0, sum_y::DOUBLE, (sum_y * spread - together * sum_x)::DOUBLE / spread) / points AS intercept,
       together::DOUBLE / nullif(spread, 0) AS slope
FROM (SELECT city_tier, bu, count(*) AS points, sum(sla)::BIGINT AS sum_x, sum(total_ret_gmv) AS sum_y,
             sum(distance * total_ret_gmv) AS together, sum(distance * sla)::BIGINT AS spread
      FROM (SELECT *, (sla * count(*) OVER segment - sum(sla) OVER segment)::BIGINT AS distance
            FROM returns_by_sla WINDOW segment AS (PARTITION BY city_tier, bu))
      GROUP BY city_tier, bu)
