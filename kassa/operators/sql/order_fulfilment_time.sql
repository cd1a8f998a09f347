-- Hours from first processing change to the final status.
WITH ch AS (SELECT DISTINCT change_id, order_id, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status, changed_at, received_at
         FROM order_status_changes),
a AS (SELECT order_id, arg_max(status, (changed_at, change_id)) AS final_status, max(changed_at) AS final_at,
             min(changed_at) FILTER (WHERE status = 'processing') AS started_at
      FROM ch GROUP BY order_id)
SELECT order_id, final_status, started_at, final_at,
       (epoch_us(final_at) - epoch_us(started_at)) / 3600000000.0 AS hours
FROM a WHERE final_status IN ('completed', 'cancelled') AND started_at IS NOT NULL
