SELECT DISTINCT pincode, slot, fc, CASE WHEN slot LIKE 'l%' THEN 'local' ELSE 'zonal' END AS reach
FROM (UNPIVOT geo_dim ON COLUMNS('^[lz][12]_') INTO NAME slot VALUE fc)
WHERE fc NOT IN ('', '0')
