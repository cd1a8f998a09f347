-- Orders dated before their customer registered.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
cd0 AS (SELECT DISTINCT * FROM shop_customers),
c AS (SELECT * FROM cd0 WHERE id IN (SELECT id FROM cd0 WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1))
SELECT o.id AS order_id, o.customer_id, o.order_date, c.registered_at, CAST(c.registered_at - o.order_date AS BIGINT) AS days_early
FROM o JOIN c ON o.customer_id = c.id
WHERE c.registered_at IS NOT NULL AND c.registered_at > o.order_date
ORDER BY order_id
