-- Orders per month and status.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
g AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS d,
             COUNT(*) FILTER (WHERE status = 'completed') AS completed,
             COUNT(*) FILTER (WHERE status = 'cancelled') AS cancelled,
             COUNT(*) FILTER (WHERE status = 'processing') AS processing
      FROM o GROUP BY 1)
SELECT strftime(d, '%m.%Y') AS month, completed, cancelled, processing FROM g ORDER BY d
