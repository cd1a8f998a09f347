-- Mean order total over every status, rounded half away from zero.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
sl AS (
  SELECT l.order_id, o.customer_id, o.order_date, o.status, l.product_id, l.quantity, p.price,
         l.quantity * p.price AS amount, p.category
  FROM order_lines l JOIN o ON l.order_id = o.id JOIN catalog_products p ON l.product_id = p.id),
tot AS (SELECT order_id, customer_id, order_date, status, CAST(SUM(amount) AS BIGINT) AS order_total FROM sl GROUP BY ALL),
s AS (SELECT CAST(SUM(order_total) AS HUGEINT) AS s, COUNT(order_total) AS n FROM tot)
SELECT CAST(CASE WHEN n = 0 THEN NULL
                 ELSE sign(s) * ((2 * abs(s) + n) // (2 * n)) END AS BIGINT) AS avg_revenue_full
FROM s
