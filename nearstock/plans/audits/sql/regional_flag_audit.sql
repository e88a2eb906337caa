-- uses: week_sales, service_edges
SELECT fc, coalesce(sum(units), 0)::BIGINT AS units, coalesce(sum(regional_units), 0)::BIGINT AS regional_units,
       coalesce(sum(units - regional_units), 0)::BIGINT AS national_units,
       coalesce(sum(regional_units) FILTER (known AND NOT serves), 0)::BIGINT AS regional_but_unserved,
       coalesce(sum(units - regional_units) FILTER (serves), 0)::BIGINT AS national_but_served,
       coalesce(sum(units) FILTER (NOT known), 0)::BIGINT AS unchecked_units
FROM (SELECT *, fc IS NOT NULL AND EXISTS (SELECT 1 FROM geo_dim g WHERE g.pincode = s.pincode) AS known,
             EXISTS (SELECT 1 FROM service_edges e WHERE e.pincode = s.pincode AND e.fc = s.fc) AS serves
      FROM week_sales s)
GROUP BY fc
