-- uses: uncancelled_units
SELECT *, units / sum(units) OVER (PARTITION BY week_start, dest_zone) AS dest_share
FROM (SELECT day - dayofweek(day)::INT AS week_start, source_zone, dest_zone, count(DISTINCT unit_id) AS units
      FROM uncancelled_units WHERE day >= DATE '2017-03-26' GROUP BY ALL)
