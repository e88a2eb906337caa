-- uses: demand_by_destination, placement_feasibility
SELECT sku, pincode, fc, count(*) OVER pair AS centre_count, 1 / count(*) OVER pair AS share,
       national_units / count(*) OVER pair AS allocated_units
FROM placement_feasibility JOIN demand_by_destination USING (sku, pincode)
WHERE eligible
WINDOW pair AS (PARTITION BY sku, pincode)
