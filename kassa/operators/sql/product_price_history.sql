-- Periods of equal price per product.
WITH e AS (SELECT product_id, valid_from, arg_max(price, entry_id) AS price
      FROM price_changes WHERE price IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS before FROM e),
h AS (SELECT product_id, price, valid_from,
             lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to
      FROM s WHERE before IS NULL OR before <> price)
SELECT product_id, price, valid_from, valid_to FROM h ORDER BY product_id, valid_from
