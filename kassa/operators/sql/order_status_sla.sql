-- Orders that reach a final status within 168 hours of entering processing, per month.
WITH ch AS (SELECT DISTINCT change_id, order_id, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status, changed_at
            FROM order_status_changes),
s AS (SELECT order_id, min(changed_at) AS started_at FROM ch WHERE status = 'processing' GROUP BY 1),
f AS (SELECT s.order_id, s.started_at, min(ch.changed_at) AS final_at
      FROM s LEFT JOIN ch ON ch.order_id = s.order_id AND ch.status IN ('completed', 'cancelled')
                         AND ch.changed_at >= s.started_at
      GROUP BY 1, 2)
SELECT strftime(started_at, '%Y-%m') AS month, COUNT(*) AS order_count,
       COUNT(*) FILTER (WHERE epoch_us(final_at) - epoch_us(started_at) <= 168 * 3600000000) AS within_limit,
       within_limit / order_count AS share
FROM f GROUP BY 1 ORDER BY 1
