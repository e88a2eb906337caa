-- Purchase-order lines with their two date keys decoded.
SELECT *,
       CASE WHEN initiated_date_key >= 10000101
            THEN try_strptime(initiated_date_key::VARCHAR, '%Y%m%d')::DATE END AS initiated,
       CASE WHEN updated_date_key >= 10000101
            THEN try_strptime(updated_date_key::VARCHAR, '%Y%m%d')::DATE END AS updated
FROM po_fact
