-- Catalog products, units and completed revenue per price band of 5000.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
sl AS (
  SELECT l.order_id, o.customer_id, o.order_date, l.product_id, l.quantity, p.price,
         l.quantity * p.price AS amount, p.category
  FROM order_lines l JOIN o ON l.order_id = o.id JOIN catalog_products p ON l.product_id = p.id
  WHERE o.status = 'completed')
SELECT CAST(floor(p.price / 5000.0) * 5000 AS BIGINT) AS band_from, COUNT(DISTINCT p.id) AS product_count,
       CAST(coalesce(SUM(sl.quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(SUM(sl.amount), 0) AS BIGINT) AS revenue
FROM catalog_products p LEFT JOIN sl ON sl.product_id = p.id
WHERE p.price IS NOT NULL GROUP BY 1 ORDER BY 1
