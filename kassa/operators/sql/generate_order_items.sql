-- Generated order lines for every distinct order id, seed 0 and 50 sellable products.
WITH ids AS (SELECT DISTINCT id AS order_id FROM shop_orders WHERE id IS NOT NULL),
k AS (SELECT order_id, 1 + (('0x' || substr(md5('0:lines:' || order_id), 1, 15))::BIGINT % 5) AS k FROM ids),
l AS (SELECT order_id, unnest(range(1, k + 1)) AS line_no FROM k)
SELECT order_id, CAST(line_no AS BIGINT) AS line_no,
       CAST((('0x' || substr(md5('0:product:' || order_id || ':' || line_no), 1, 15))::BIGINT % 50) AS BIGINT) AS product_id,
       CAST(1 + (('0x' || substr(md5('0:quantity:' || order_id || ':' || line_no), 1, 15))::BIGINT % 3) AS BIGINT) AS quantity
FROM l
