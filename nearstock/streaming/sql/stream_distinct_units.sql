-- uses: uncancelled_units
SELECT reserve_date_key, fc, count(DISTINCT unit_id) AS units
FROM uncancelled_units WHERE reserve_date_key >= 20170326
GROUP BY ALL
