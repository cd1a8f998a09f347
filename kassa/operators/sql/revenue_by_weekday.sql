-- Completed revenue and orders per day of the week.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
sl AS (
  SELECT l.order_id, o.customer_id, o.order_date, l.product_id, l.quantity, p.price,
         l.quantity * p.price AS amount, p.category
  FROM order_lines l JOIN o ON l.order_id = o.id JOIN catalog_products p ON l.product_id = p.id
  WHERE o.status = 'completed')
SELECT CAST(isodow(order_date) AS INTEGER) AS weekday, CAST(SUM(amount) AS BIGINT) AS revenue,
       COUNT(DISTINCT order_id) AS order_count
FROM sl GROUP BY 1 ORDER BY 1
