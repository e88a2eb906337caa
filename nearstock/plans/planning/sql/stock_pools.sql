-- uses: week_sales, service_edges
WITH RECURSIVE served AS (
    SELECT DISTINCT s.sku, s.pincode, e.fc FROM week_sales s JOIN service_edges e USING (pincode)
), links AS (
    SELECT DISTINCT a.sku, a.fc, b.fc AS other FROM served a JOIN served b USING (sku, pincode)
), chains AS (
    SELECT * FROM links
    UNION
    SELECT c.sku, c.fc, l.other FROM chains c JOIN links l ON l.sku = c.sku AND l.fc = c.other
), pools AS (
    SELECT sku, fc, min(other) AS pool, count(*) AS pool_centres FROM chains GROUP BY sku, fc
)
SELECT sku, fc, pool, pool_centres, pool_pincodes
FROM pools
JOIN (SELECT sku, pool, count(DISTINCT pincode) AS pool_pincodes FROM pools JOIN served USING (sku, fc) GROUP BY ALL)
  USING (sku, pool)
