-- Exact ABC classes within each category.
WITH rev AS (
  SELECT p.id AS product_id, p.name, p.category, CAST(COALESCE(SUM(l.quantity * p.price), 0) AS BIGINT) AS revenue
  FROM catalog_products p LEFT JOIN order_lines l ON l.product_id = p.id
  GROUP BY p.id, p.name, p.category),
t AS (SELECT category, CAST(SUM(revenue) AS HUGEINT) AS total FROM rev GROUP BY category),
x AS (SELECT r.*, t.total, SUM(r.revenue) OVER (PARTITION BY r.category ORDER BY r.revenue DESC) AS cum
      FROM rev r JOIN t USING (category))
SELECT product_id, category, revenue,
       CASE WHEN total = 0 THEN 0.0 ELSE CAST(cum AS DOUBLE) * 100.0 / total END AS cumulative_pct,
       CASE WHEN cum * 100 <= total * 80 THEN 'A' WHEN cum * 100 <= total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM x ORDER BY category, revenue DESC, product_id
