-- uses: dated_po_lines
SELECT sku, coalesce(COLUMNS('^fc'), 0)
FROM (SELECT sku, fc, updated - initiated AS days FROM dated_po_lines
      WHERE line_status = 'completed' AND created_at >= DATE '2016-11-01' AND updated >= initiated AND sku IS NOT NULL
        AND regexp_full_match(fc, 'fc(0[1-9]|1[0-3])'))
PIVOT (avg(days) FOR fc IN ('fc01', 'fc02', 'fc03', 'fc04', 'fc05', 'fc06', 'fc07', 'fc08', 'fc09', 'fc10', 'fc11',
                            'fc12', 'fc13'))
