-- uses: uncancelled_units
SELECT sku, week_end, count(DISTINCT unit_id) AS units, count(DISTINCT unit_id) < 30 AS shallow
FROM (SELECT sku, unit_id, day + unnest(range(28))::INT AS week_end
      FROM uncancelled_units WHERE is_first_party = 1 AND sku IS NOT NULL)
WHERE dayofweek(week_end) = 6
GROUP BY sku, week_end
