-- ABC classes from exact cumulative revenue shares.
WITH rev AS (
  SELECT p.id AS product_id, p.name, p.category, CAST(COALESCE(SUM(l.quantity * p.price), 0) AS BIGINT) AS revenue
  FROM catalog_products p LEFT JOIN order_lines l ON l.product_id = p.id
  GROUP BY p.id, p.name, p.category),
ex0 AS (
  SELECT r.*, t.total, SUM(r.revenue) OVER (ORDER BY r.revenue DESC) AS cum
  FROM rev r, (SELECT CAST(SUM(revenue) AS HUGEINT) AS total FROM rev) t),
exact AS (
  SELECT product_id, name, revenue,
         CASE WHEN total = 0 THEN 0.0 ELSE revenue * 100.0 / total END AS revenue_pct,
         CASE WHEN total = 0 THEN 0.0 ELSE CAST(cum AS DOUBLE) * 100.0 / total END AS cumulative_pct,
         CASE WHEN cum * 100 <= total * 80 THEN 'A' WHEN cum * 100 <= total * 95 THEN 'B' ELSE 'C' END AS abc_class
  FROM ex0)
SELECT * FROM exact ORDER BY revenue DESC, product_id
