-- Orders per day, any status.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
g AS (SELECT order_date AS d, COUNT(*) AS order_count FROM o GROUP BY 1)
SELECT strftime(d, '%d.%m.%Y') AS period, order_count FROM g ORDER BY d
