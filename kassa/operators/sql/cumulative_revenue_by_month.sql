-- Running total of monthly completed revenue.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
sl AS (
  SELECT l.order_id, o.customer_id, o.order_date, o.status, l.product_id, l.quantity, p.price,
         l.quantity * p.price AS amount, p.category
  FROM order_lines l JOIN o ON l.order_id = o.id JOIN catalog_products p ON l.product_id = p.id),
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS ms, CAST(SUM(amount) AS BIGINT) AS revenue,
             COUNT(DISTINCT order_id) AS order_count FROM sl WHERE status = 'completed' GROUP BY 1)
SELECT strftime(ms, '%Y-%m') AS month, revenue,
       CAST(SUM(revenue) OVER (ORDER BY ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_revenue
FROM m ORDER BY ms
