-- Orders per number of order lines.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
n AS (SELECT o.id, COUNT(l.order_id) AS line_count FROM o LEFT JOIN order_lines l ON l.order_id = o.id GROUP BY o.id)
SELECT line_count, COUNT(*) AS order_count FROM n GROUP BY line_count ORDER BY line_count
