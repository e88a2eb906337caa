-- uses: returns_by_sla
SELECT bu, city_tier, sla, rto_units, total_units,
       sum(rto_units) OVER segment / nullif(sum(total_units) OVER segment, 0) AS rto_rate
FROM returns_by_sla
WINDOW segment AS (PARTITION BY bu, city_tier)
