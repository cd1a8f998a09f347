-- Share of each month's orders that were cancelled.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
g AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS d, COUNT(*) AS order_count,
             COUNT(*) FILTER (WHERE status = 'cancelled') AS cancelled FROM o GROUP BY 1)
SELECT strftime(d, '%Y-%m') AS month, order_count, cancelled, CAST(cancelled AS DOUBLE) / order_count AS cancel_rate
FROM g ORDER BY d
