-- Distinct ordering customers and orders per Monday-to-Sunday week.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1))
SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, COUNT(DISTINCT customer_id) AS active_customers,
       COUNT(*) AS order_count
FROM o WHERE customer_id IS NOT NULL GROUP BY 1 ORDER BY 1
