-- Daily orders with a trailing seven-day total, empty days filled.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
d AS (SELECT order_date AS day, COUNT(*) AS n FROM o GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
f AS (SELECT cal.day, COALESCE(d.n, 0) AS order_count FROM cal LEFT JOIN d USING (day))
SELECT day, order_count,
       CAST(SUM(order_count) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_7d,
       SUM(order_count) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS rolling_avg
FROM f ORDER BY day
