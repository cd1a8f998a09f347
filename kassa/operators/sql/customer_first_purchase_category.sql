-- Main category of each customer's first completed order, and the categories bought later.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
sl AS (
  SELECT l.order_id, o.customer_id, o.order_date, l.product_id, l.quantity, p.price,
         l.quantity * p.price AS amount, p.category
  FROM order_lines l JOIN o ON l.order_id = o.id JOIN catalog_products p ON l.product_id = p.id
  WHERE o.status = 'completed'),
n AS (SELECT *, dense_rank() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS nth
      FROM sl WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, order_date, category,
             row_number() OVER (PARTITION BY customer_id ORDER BY SUM(coalesce(amount, 0)) DESC, category) AS place
      FROM n WHERE nth = 1 GROUP BY 1, 2, 3),
l AS (SELECT customer_id, MAX(nth) - 1 AS later_orders,
             coalesce(list_sort(list(DISTINCT category) FILTER (WHERE nth > 1)), []) AS later_categories
      FROM n GROUP BY 1)
SELECT customer_id, order_date AS first_order_date, category AS first_category, later_orders, later_categories
FROM c JOIN l USING (customer_id) WHERE place = 1
