-- Ten customers with most completed revenue.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
cd0 AS (SELECT DISTINCT * FROM shop_customers),
c AS (SELECT * FROM cd0 WHERE id IN (SELECT id FROM cd0 WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
sl AS (
  SELECT l.order_id, o.customer_id, o.order_date, o.status, l.product_id, l.quantity, p.price,
         l.quantity * p.price AS amount, p.category
  FROM order_lines l JOIN o ON l.order_id = o.id JOIN catalog_products p ON l.product_id = p.id),
pc AS (SELECT customer_id, CAST(SUM(amount) AS BIGINT) AS revenue, COUNT(DISTINCT order_id) AS order_count
       FROM sl WHERE status = 'completed' GROUP BY customer_id),
j AS (SELECT pc.*, c.name, c.city FROM pc JOIN c ON pc.customer_id = c.id),
r AS (SELECT CAST(RANK() OVER (ORDER BY revenue DESC NULLS FIRST) AS INTEGER) AS rank, * FROM j)
SELECT rank, customer_id, name, city, order_count, revenue FROM r
ORDER BY revenue DESC NULLS FIRST, customer_id LIMIT 10
