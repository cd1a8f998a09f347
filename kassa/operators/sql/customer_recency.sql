-- Days since each customer's last order as of 2026-01-01, with a segment.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
cd0 AS (SELECT DISTINCT * FROM shop_customers),
c AS (SELECT * FROM cd0 WHERE id IN (SELECT id FROM cd0 WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
l AS (SELECT customer_id, MAX(order_date) AS last_date FROM o GROUP BY customer_id),
j AS (SELECT l.customer_id, c.name, l.last_date, CAST(DATE '2026-01-01' - l.last_date AS BIGINT) AS days_since
      FROM l JOIN c ON l.customer_id = c.id)
SELECT customer_id, name, strftime(last_date, '%d.%m.%Y') AS last_order, days_since,
       CASE WHEN days_since <= 60 THEN 'active' WHEN days_since <= 180 THEN 'medium' ELSE 'lapsed' END AS segment
FROM j ORDER BY days_since, customer_id
