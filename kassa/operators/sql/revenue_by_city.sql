-- Completed revenue, buyers and orders per stored city.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
cd0 AS (SELECT DISTINCT * FROM shop_customers),
c AS (SELECT * FROM cd0 WHERE id IN (SELECT id FROM cd0 WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
sl AS (
  SELECT l.order_id, o.customer_id, o.order_date, o.status, l.product_id, l.quantity, p.price,
         l.quantity * p.price AS amount, p.category
  FROM order_lines l JOIN o ON l.order_id = o.id JOIN catalog_products p ON l.product_id = p.id)
SELECT c.city, COUNT(DISTINCT sl.customer_id) AS customer_count, COUNT(DISTINCT sl.order_id) AS order_count,
       CAST(SUM(sl.amount) AS BIGINT) AS revenue
FROM sl JOIN c ON sl.customer_id = c.id WHERE sl.status = 'completed'
GROUP BY c.city ORDER BY revenue DESC NULLS FIRST, c.city ASC NULLS FIRST
