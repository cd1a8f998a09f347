-- Units sold in the 28 days before and from each price change.
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
e AS (SELECT product_id, valid_from, arg_max(price, entry_id) AS price
      FROM price_changes WHERE price IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS before FROM e),
h AS (SELECT product_id, valid_from AS changed_on, before AS old_price, price AS new_price
      FROM s WHERE before <> price AND product_id IN (SELECT id FROM catalog_products)),
b AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM shop_orders),
w AS (SELECT h.* FROM h, b WHERE changed_on - 28 >= lo AND changed_on + 27 <= hi),
u AS (SELECT l.product_id, o.order_date, l.quantity FROM order_lines l JOIN o ON l.order_id = o.id WHERE o.status = 'completed')
SELECT w.product_id, changed_on, old_price, new_price,
       CAST(coalesce(sum(quantity) FILTER (WHERE order_date < changed_on), 0) AS BIGINT) AS units_before,
       CAST(coalesce(sum(quantity) FILTER (WHERE order_date >= changed_on), 0) AS BIGINT) AS units_after
FROM w LEFT JOIN u ON u.product_id = w.product_id AND order_date >= changed_on - 28 AND order_date < changed_on + 28
GROUP BY ALL ORDER BY w.product_id, changed_on
