-- Orders whose snapshot status differs from the latest fed status.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
ch AS (SELECT DISTINCT change_id, order_id, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status, changed_at, received_at
         FROM order_status_changes),
lt AS (SELECT order_id, arg_max(status, (changed_at, change_id)) AS status, max(changed_at) AS changed_at FROM ch GROUP BY order_id)
SELECT o.id, o.status AS snapshot_status, lt.status AS feed_status, lt.changed_at AS feed_changed_at
FROM o JOIN lt ON lt.order_id = o.id WHERE o.status IS DISTINCT FROM lt.status ORDER BY o.id
