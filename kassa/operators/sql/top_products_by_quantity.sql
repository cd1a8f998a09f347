-- Ten products with most completed units sold.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
sl AS (
  SELECT l.order_id, o.customer_id, o.order_date, o.status, l.product_id, l.quantity, p.price,
         l.quantity * p.price AS amount, p.category
  FROM order_lines l JOIN o ON l.order_id = o.id JOIN catalog_products p ON l.product_id = p.id),
pp AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS quantity
       FROM sl WHERE status = 'completed' GROUP BY product_id),
r AS (SELECT CAST(RANK() OVER (ORDER BY quantity DESC NULLS FIRST) AS INTEGER) AS rank, pp.*, p.name
      FROM pp JOIN catalog_products p ON pp.product_id = p.id)
SELECT rank, product_id, name, quantity FROM r
ORDER BY quantity DESC NULLS FIRST, product_id LIMIT 10
