-- Product names shared by several catalog ids.
SELECT name, COUNT(*) AS product_count, COUNT(DISTINCT category) AS category_count, list_sort(list(id)) AS product_ids
FROM catalog_products GROUP BY name HAVING COUNT(*) >= 2
ORDER BY product_count DESC, name
