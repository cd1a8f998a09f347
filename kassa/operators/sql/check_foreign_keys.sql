-- Foreign key values without a parent row.
SELECT 'shop_orders.customer_id' AS constraint_name, customer_id AS key_value, COUNT(*) AS row_count
FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM shop_customers WHERE id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'order_lines.order_id', order_id, COUNT(*)
FROM order_lines WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL)
GROUP BY order_id
UNION ALL
SELECT 'order_lines.product_id', product_id, COUNT(*)
FROM order_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM catalog_products WHERE id IS NOT NULL)
GROUP BY product_id
