WITH days AS (
    SELECT sku, fc, DATE '1899-12-30' + date_serial AS day, sum(stock) AS stock FROM inventory
    WHERE sku <> '' AND fc IS NOT NULL AND date_serial BETWEEN 1 AND 2958465 GROUP BY ALL
), empty_days AS (
    SELECT d.*, b.stock AS stock_before, a.stock AS stock_after
    FROM days d
    LEFT JOIN days b ON b.sku = d.sku AND b.fc = d.fc AND b.day = d.day - 1
    LEFT JOIN days a ON a.sku = d.sku AND a.fc = d.fc AND a.day = d.day + 1
    WHERE d.stock <= 0
)
SELECT s.sku, s.fc, s.day AS first_date, min(e.day) AS last_date, (min(e.day) - s.day + 1)::INT AS day_count,
       arg_min(e.stock_after IS NOT NULL, e.day) AS restocked
FROM empty_days s JOIN empty_days e ON e.sku = s.sku AND e.fc = s.fc AND e.day >= s.day
WHERE coalesce(s.stock_before, 1) > 0 AND coalesce(e.stock_after, 1) > 0
GROUP BY s.sku, s.fc, s.day
