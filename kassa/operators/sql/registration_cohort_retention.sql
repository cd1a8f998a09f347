-- Active customers per registration cohort and month offset.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
cd0 AS (SELECT DISTINCT * FROM shop_customers),
c AS (SELECT * FROM cd0 WHERE id IN (SELECT id FROM cd0 WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
cc AS (SELECT id, CAST(date_trunc('month', registered_at) AS DATE) AS cm FROM c WHERE registered_at IS NOT NULL),
sz AS (SELECT cm, COUNT(*) AS cohort_size FROM cc GROUP BY cm),
act AS (SELECT DISTINCT o.customer_id, CAST(date_trunc('month', o.order_date) AS DATE) AS om FROM o WHERE customer_id IS NOT NULL)
SELECT strftime(cc.cm, '%Y-%m') AS cohort_month,
       CAST((year(act.om) * 12 + month(act.om)) - (year(cc.cm) * 12 + month(cc.cm)) AS INTEGER) AS month_offset,
       ANY_VALUE(sz.cohort_size) AS cohort_size, COUNT(DISTINCT act.customer_id) AS active_customers
FROM act JOIN cc ON act.customer_id = cc.id JOIN sz ON sz.cm = cc.cm
GROUP BY 1, 2 ORDER BY 1, 2
