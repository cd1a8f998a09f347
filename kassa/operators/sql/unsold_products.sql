-- Catalog products on no order line.
SELECT id AS product_id, name, category, price FROM catalog_products
WHERE id NOT IN (SELECT product_id FROM order_lines WHERE product_id IS NOT NULL)
ORDER BY product_id
