-- Validity history of each order's distinct status changes.
WITH ch AS (SELECT DISTINCT change_id, order_id, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status, changed_at, received_at
         FROM order_status_changes)
SELECT change_id, order_id, status, changed_at AS valid_from,
       LEAD(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS valid_to,
       LEAD(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, change_id) IS NULL AS is_current
FROM ch
