-- Duplicate and null ids of customers, products and orders.
SELECT 'shop_customers' AS table_name, id AS key_value, CASE WHEN id IS NULL THEN 'null' ELSE 'duplicate' END AS violation, COUNT(*) AS row_count
FROM shop_customers GROUP BY id HAVING id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'catalog_products', id, CASE WHEN id IS NULL THEN 'null' ELSE 'duplicate' END, COUNT(*)
FROM catalog_products GROUP BY id HAVING id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'shop_orders', id, CASE WHEN id IS NULL THEN 'null' ELSE 'duplicate' END, COUNT(*)
FROM shop_orders GROUP BY id HAVING id IS NULL OR COUNT(*) > 1
