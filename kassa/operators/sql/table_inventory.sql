-- Stored row count of each shop table.
SELECT * FROM (
  SELECT 'catalog_pages' AS table_name, COUNT(*) AS row_count FROM catalog_pages
  UNION ALL SELECT 'catalog_products', COUNT(*) FROM catalog_products
  UNION ALL SELECT 'order_lines', COUNT(*) FROM order_lines
  UNION ALL SELECT 'order_status_changes', COUNT(*) FROM order_status_changes
  UNION ALL SELECT 'shop_customers', COUNT(*) FROM shop_customers
  UNION ALL SELECT 'shop_orders', COUNT(*) FROM shop_orders
) ORDER BY table_name
