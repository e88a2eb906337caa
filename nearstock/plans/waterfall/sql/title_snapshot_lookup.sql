SELECT sku, min(title) AS title, count(DISTINCT title) AS title_count
FROM product_dim WHERE sku IS NOT NULL GROUP BY sku
