-- Counts of each status step in the feed.
WITH ch AS (SELECT DISTINCT change_id, order_id, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status, changed_at, received_at
         FROM order_status_changes),
s AS (SELECT LAG(status) OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS from_status, status AS to_status FROM ch)
SELECT from_status, to_status, COUNT(*) AS transition_count FROM s GROUP BY ALL
