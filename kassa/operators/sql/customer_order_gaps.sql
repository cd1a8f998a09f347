-- Mean and longest gap between the orders of each repeat customer.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
s AS (SELECT customer_id, order_date,
             order_date - LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
      FROM o WHERE customer_id IS NOT NULL)
SELECT customer_id, COUNT(*) AS order_count, MIN(order_date) AS first_order, MAX(order_date) AS last_order,
       CAST(MAX(order_date) - MIN(order_date) AS DOUBLE) / (COUNT(*) - 1) AS mean_gap_days,
       CAST(COALESCE(MAX(gap), 0) AS BIGINT) AS max_gap_days
FROM s GROUP BY customer_id HAVING COUNT(*) >= 2 ORDER BY customer_id
