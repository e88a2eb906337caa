-- uses: uncancelled_units
SELECT sku, bu, super_category, category, sub_category, vertical, brand, title, count(DISTINCT unit_id) AS units
FROM uncancelled_units
WHERE reserve_date_key > 20170506 AND reserve_date_key <= 20170603 AND is_first_party = 1
GROUP BY ALL HAVING count(DISTINCT unit_id) < 30
