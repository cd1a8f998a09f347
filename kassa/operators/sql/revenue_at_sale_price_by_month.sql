-- Completed revenue at the prices of the order day and at current prices, per month.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
sl AS (
  SELECT l.order_id, o.customer_id, o.order_date, l.product_id, l.quantity, p.price,
         l.quantity * p.price AS amount, p.category
  FROM order_lines l JOIN o ON l.order_id = o.id JOIN catalog_products p ON l.product_id = p.id
  WHERE o.status = 'completed'),
e AS (SELECT product_id, valid_from, arg_max(price, entry_id) AS price
      FROM price_changes WHERE price IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS before FROM e),
h AS (SELECT product_id, price, valid_from,
             lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to
      FROM s WHERE before IS NULL OR before <> price)
SELECT strftime(order_date, '%Y-%m') AS month, CAST(SUM(sl.quantity * h.price) AS BIGINT) AS revenue_at_sale,
       CAST(SUM(sl.amount) AS BIGINT) AS revenue_at_current,
       COUNT(*) FILTER (WHERE h.price IS NULL) AS unpriced_lines
FROM sl LEFT JOIN h ON h.product_id = sl.product_id AND sl.order_date >= h.valid_from
                   AND (h.valid_to IS NULL OR sl.order_date < h.valid_to)
GROUP BY 1 ORDER BY 1
