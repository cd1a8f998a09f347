-- Product pairs held together by at least five completed baskets.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
b AS (
  SELECT DISTINCT l.order_id, l.product_id
  FROM order_lines l JOIN o ON l.order_id = o.id JOIN catalog_products p ON l.product_id = p.id
  WHERE o.status = 'completed')
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS order_count
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 5
ORDER BY order_count DESC, product_a, product_b
