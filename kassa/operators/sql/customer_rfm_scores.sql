-- Recency, frequency and monetary scores 1..5 as of 2026-01-01.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
cd0 AS (SELECT DISTINCT * FROM shop_customers),
c AS (SELECT * FROM cd0 WHERE id IN (SELECT id FROM cd0 WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
sl AS (
  SELECT l.order_id, o.customer_id, o.order_date, o.status, l.product_id, l.quantity, p.price,
         l.quantity * p.price AS amount, p.category
  FROM order_lines l JOIN o ON l.order_id = o.id JOIN catalog_products p ON l.product_id = p.id),
oc AS (SELECT * FROM o WHERE status = 'completed'),
mon AS (SELECT customer_id, SUM(amount) AS m FROM sl WHERE status = 'completed' GROUP BY customer_id),
pop AS (SELECT oc.customer_id, CAST(DATE '2026-01-01' - MAX(oc.order_date) AS BIGINT) AS recency_days,
               COUNT(*) AS frequency, CAST(COALESCE(ANY_VALUE(mon.m), 0) AS BIGINT) AS monetary
        FROM oc JOIN c ON oc.customer_id = c.id LEFT JOIN mon ON mon.customer_id = oc.customer_id
        GROUP BY oc.customer_id),
n AS (SELECT COUNT(*) AS n FROM pop)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (SELECT COUNT(*) FROM pop q WHERE q.recency_days > p.recency_days) / n.n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (SELECT COUNT(*) FROM pop q WHERE q.frequency < p.frequency) / n.n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (SELECT COUNT(*) FROM pop q WHERE q.monetary < p.monetary) / n.n) AS INTEGER) AS m_score
FROM pop p, n
