SELECT *, sum(row_count) OVER (PARTITION BY feed ORDER BY days_after)
          / sum(row_count) OVER (PARTITION BY feed) AS arrived_share
FROM (SELECT feed, (loaded_at::DATE - DATE '1899-12-30' - date_serial)::INT AS days_after, count(*) AS row_count
      FROM (SELECT 'sales_day' AS feed, date_serial, loaded_at FROM sales_day
            UNION ALL SELECT 'inventory', date_serial, loaded_at FROM inventory)
      WHERE date_serial BETWEEN 1 AND 2958465
      GROUP BY ALL)
