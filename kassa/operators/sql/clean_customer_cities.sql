-- Customer town spellings grouped by their normalised key.
WITH n AS (
  SELECT id, city,
         lower(regexp_replace(regexp_replace(trim(regexp_replace(nfc_normalize(city), '\s+', ' ', 'g')), '^[гГ]\.\s*', ''), '^\s+', '')) AS city_key
  FROM shop_customers WHERE city IS NOT NULL)
SELECT city_key, COUNT(DISTINCT id) AS customer_count, list_sort(list(DISTINCT city)) AS spellings
FROM n WHERE city_key <> '' GROUP BY city_key ORDER BY customer_count DESC, city_key
