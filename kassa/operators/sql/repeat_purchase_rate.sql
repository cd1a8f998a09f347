-- Buyers with a completed order, repeat buyers and their share.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
b AS (SELECT customer_id, COUNT(*) AS n FROM o WHERE status = 'completed' AND customer_id IS NOT NULL GROUP BY customer_id)
SELECT COUNT(*) AS buyers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       CASE WHEN COUNT(*) = 0 THEN NULL ELSE CAST(COUNT(*) FILTER (WHERE n >= 2) AS DOUBLE) / COUNT(*) END AS repeat_rate
FROM b
