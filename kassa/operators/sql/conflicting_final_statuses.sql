-- Orders with different statuses at one instant.
WITH ch AS (SELECT DISTINCT change_id, order_id, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status, changed_at, received_at
         FROM order_status_changes)
SELECT order_id, changed_at, list_sort(list(DISTINCT status)) AS statuses, list_sort(list(DISTINCT change_id)) AS change_ids
FROM ch GROUP BY order_id, changed_at HAVING COUNT(DISTINCT status) >= 2
ORDER BY order_id, changed_at
