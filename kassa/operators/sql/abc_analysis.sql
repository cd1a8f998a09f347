-- ABC classes with shares rounded to 2 decimals before accumulating.
WITH rev AS (
  SELECT p.id AS product_id, p.name, p.category, CAST(COALESCE(SUM(l.quantity * p.price), 0) AS BIGINT) AS revenue
  FROM catalog_products p LEFT JOIN order_lines l ON l.product_id = p.id
  GROUP BY p.id, p.name, p.category),
rnd AS (
  SELECT r.*, CASE WHEN t.total = 0 THEN 0
                   ELSE CAST(sign(r.revenue) * ((2 * 10000 * CAST(abs(r.revenue) AS HUGEINT) + t.total) // (2 * t.total)) AS BIGINT) END AS bp
  FROM rev r, (SELECT CAST(SUM(revenue) AS HUGEINT) AS total FROM rev) t),
rc AS (SELECT *, SUM(bp) OVER (ORDER BY revenue DESC) AS cum_bp FROM rnd),
rounded AS (SELECT product_id, name, revenue, bp / 100.0 AS revenue_pct, cum_bp / 100.0 AS cumulative_pct,
                   CASE WHEN cum_bp <= 8000 THEN 'A' WHEN cum_bp <= 9500 THEN 'B' ELSE 'C' END AS abc_class
            FROM rc)
SELECT * FROM rounded ORDER BY revenue DESC, product_id
