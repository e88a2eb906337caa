-- The reported week's sales rows that name a product.
SELECT * FROM sales_day WHERE date_serial BETWEEN 42883 AND 42889 AND sku <> ''
