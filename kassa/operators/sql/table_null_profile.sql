-- Row and null counts per column of every shop table.
SELECT 'shop_customers' AS table_name, column_name, row_count, null_count FROM (
  SELECT COUNT(*) AS row_count, COUNT(*) FILTER (WHERE id IS NULL) AS id, COUNT(*) FILTER (WHERE name IS NULL) AS name,
         COUNT(*) FILTER (WHERE city IS NULL) AS city, COUNT(*) FILTER (WHERE registered_at IS NULL) AS registered_at
  FROM shop_customers) UNPIVOT (null_count FOR column_name IN (id, name, city, registered_at))
UNION ALL
SELECT 'catalog_products', column_name, row_count, null_count FROM (
  SELECT COUNT(*) AS row_count, COUNT(*) FILTER (WHERE id IS NULL) AS id, COUNT(*) FILTER (WHERE name IS NULL) AS name,
         COUNT(*) FILTER (WHERE category IS NULL) AS category, COUNT(*) FILTER (WHERE price IS NULL) AS price
  FROM catalog_products) UNPIVOT (null_count FOR column_name IN (id, name, category, price))
UNION ALL
SELECT 'shop_orders', column_name, row_count, null_count FROM (
  SELECT COUNT(*) AS row_count, COUNT(*) FILTER (WHERE id IS NULL) AS id, COUNT(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
         COUNT(*) FILTER (WHERE order_date IS NULL) AS order_date, COUNT(*) FILTER (WHERE status IS NULL) AS status
  FROM shop_orders) UNPIVOT (null_count FOR column_name IN (id, customer_id, order_date, status))
UNION ALL
SELECT 'order_lines', column_name, row_count, null_count FROM (
  SELECT COUNT(*) AS row_count, COUNT(*) FILTER (WHERE order_id IS NULL) AS order_id, COUNT(*) FILTER (WHERE product_id IS NULL) AS product_id,
         COUNT(*) FILTER (WHERE quantity IS NULL) AS quantity
  FROM order_lines) UNPIVOT (null_count FOR column_name IN (order_id, product_id, quantity))
UNION ALL
SELECT 'order_status_changes', column_name, row_count, null_count FROM (
  SELECT COUNT(*) AS row_count, COUNT(*) FILTER (WHERE change_id IS NULL) AS change_id, COUNT(*) FILTER (WHERE order_id IS NULL) AS order_id,
         COUNT(*) FILTER (WHERE status IS NULL) AS status, COUNT(*) FILTER (WHERE changed_at IS NULL) AS changed_at,
         COUNT(*) FILTER (WHERE received_at IS NULL) AS received_at
  FROM order_status_changes) UNPIVOT (null_count FOR column_name IN (change_id, order_id, status, changed_at, received_at))
UNION ALL
SELECT 'catalog_pages', column_name, row_count, null_count FROM (
  SELECT COUNT(*) AS row_count, COUNT(*) FILTER (WHERE page_no IS NULL) AS page_no, COUNT(*) FILTER (WHERE html IS NULL) AS html,
         COUNT(*) FILTER (WHERE category IS NULL) AS category, COUNT(*) FILTER (WHERE separator IS NULL) AS separator
  FROM catalog_pages) UNPIVOT (null_count FOR column_name IN (page_no, html, category, separator))
