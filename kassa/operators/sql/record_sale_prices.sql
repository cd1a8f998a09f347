-- Every sales line at the price in force on its order day.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
e AS (SELECT product_id, valid_from, arg_max(price, entry_id) AS price
      FROM price_changes WHERE price IS NOT NULL GROUP BY 1, 2),
sl AS (
  SELECT l.order_id, o.customer_id, o.order_date, o.status, l.product_id, l.quantity
  FROM order_lines l JOIN o ON l.order_id = o.id JOIN catalog_products p ON l.product_id = p.id)
SELECT sl.*, e.price AS unit_price, sl.quantity * e.price AS amount
FROM sl ASOF LEFT JOIN e ON sl.product_id = e.product_id AND sl.order_date >= e.valid_from
