-- uses: dated_po_lines
WITH spans AS (
    SELECT sku, fc, date_serial AS first_serial, lead(date_serial) OVER pair AS next_serial,
           sum(stock)::BIGINT AS from_stock, lead(sum(stock)::BIGINT) OVER pair AS to_stock
    FROM inventory
    WHERE sku <> '' AND fc IS NOT NULL AND stock IS NOT NULL AND date_serial BETWEEN 1 AND 2958465
    GROUP BY sku, fc, date_serial
    WINDOW pair AS (PARTITION BY sku, fc ORDER BY date_serial)
), moved AS (
    SELECT sku, fc, DATE '1899-12-30' + first_serial AS from_date, DATE '1899-12-30' + next_serial AS to_date,
           from_stock, to_stock,
           coalesce((SELECT sum(qty_received) FROM dated_po_lines p
                     WHERE p.sku = s.sku AND p.fc = s.fc AND line_status = 'completed'
                       AND updated - DATE '1899-12-30' BETWEEN first_serial AND next_serial - 1), 0)::BIGINT AS received_units,
           coalesce((SELECT sum(units) FROM sales_day d
                     WHERE d.sku = s.sku AND d.fc = s.fc
                       AND date_serial BETWEEN first_serial AND next_serial - 1), 0)::BIGINT AS shipped_units
    FROM spans s
    WHERE next_serial IS NOT NULL
)
SELECT *, to_stock - from_stock - received_units + shipped_units AS unexplained_units FROM moved
