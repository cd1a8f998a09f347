-- Messages received more than a day after the change.
WITH ch AS (SELECT DISTINCT change_id, order_id, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status, changed_at, received_at
         FROM order_status_changes)
SELECT change_id, order_id, status, changed_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM ch WHERE epoch_us(received_at) - epoch_us(changed_at) > 86400000000
ORDER BY change_id
