-- Orders still processing more than 30 days before 2026-01-01.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
ch AS (SELECT DISTINCT change_id, order_id, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status, changed_at, received_at
         FROM order_status_changes),
lt AS (SELECT order_id, arg_max(status, (changed_at, change_id)) AS status, max(changed_at) AS changed_at FROM ch GROUP BY order_id),
cur AS (SELECT o.id, o.customer_id, o.order_date, COALESCE(lt.status, o.status) AS status FROM o LEFT JOIN lt ON lt.order_id = o.id)
SELECT id, customer_id, order_date, CAST(DATE '2026-01-01' - order_date AS BIGINT) AS days_open
FROM cur WHERE status = 'processing' AND DATE '2026-01-01' - order_date > 30
ORDER BY days_open DESC, id
