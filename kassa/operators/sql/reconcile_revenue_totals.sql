-- Monthly revenue against order totals.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
sl AS (
  SELECT l.order_id, o.customer_id, o.order_date, o.status, l.product_id, l.quantity, p.price,
         l.quantity * p.price AS amount, p.category
  FROM order_lines l JOIN o ON l.order_id = o.id JOIN catalog_products p ON l.product_id = p.id),
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS ms, CAST(SUM(amount) AS BIGINT) AS revenue,
             COUNT(DISTINCT order_id) AS order_count FROM sl WHERE status = 'completed' GROUP BY 1),
t AS (SELECT order_id, SUM(amount) AS total FROM sl WHERE status = 'completed' GROUP BY order_id),
a AS (SELECT CAST(SUM(revenue) AS BIGINT) AS monthly_sum, CAST(SUM(order_count) AS BIGINT) AS order_months FROM m),
b AS (SELECT CAST(SUM(total) AS BIGINT) AS totals_sum, COUNT(*) AS orders FROM t)
SELECT monthly_sum, totals_sum, order_months, orders,
       (monthly_sum IS NOT DISTINCT FROM totals_sum) AND order_months >= orders AS consistent
FROM a, b
