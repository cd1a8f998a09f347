-- First and last order, orders, completed orders and completed revenue per customer.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
cd0 AS (SELECT DISTINCT * FROM shop_customers),
c AS (SELECT * FROM cd0 WHERE id IN (SELECT id FROM cd0 WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
sl AS (
  SELECT l.order_id, o.customer_id, o.order_date, o.status, l.product_id, l.quantity, p.price,
         l.quantity * p.price AS amount, p.category
  FROM order_lines l JOIN o ON l.order_id = o.id JOIN catalog_products p ON l.product_id = p.id),
r AS (SELECT customer_id, SUM(amount) AS rev FROM sl WHERE status = 'completed' GROUP BY customer_id)
SELECT o.customer_id, MIN(o.order_date) AS first_order, MAX(o.order_date) AS last_order, COUNT(*) AS order_count,
       COUNT(*) FILTER (WHERE o.status = 'completed') AS completed_orders,
       CAST(COALESCE(ANY_VALUE(r.rev), 0) AS BIGINT) AS completed_revenue
FROM o JOIN c ON o.customer_id = c.id LEFT JOIN r ON r.customer_id = o.customer_id
GROUP BY o.customer_id
