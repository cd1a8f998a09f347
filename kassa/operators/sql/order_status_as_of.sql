-- Status of every order at 2025-07-01 00:00 UTC by event time.
WITH ch AS (SELECT DISTINCT change_id, order_id, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status, changed_at, received_at
         FROM order_status_changes)
SELECT order_id, arg_max(status, (changed_at, change_id)) AS status, max(changed_at) AS since
FROM ch WHERE changed_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
GROUP BY order_id ORDER BY order_id
