-- Generated orders, five for each distinct customer id on average, seed 0, up to 2026-01-01.
WITH c AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS place
           FROM (SELECT DISTINCT id FROM shop_customers WHERE id IS NOT NULL)),
n AS (SELECT count(*) AS n FROM c),
i AS (SELECT unnest(range(5 * n)) AS id, n FROM n),
d AS (SELECT id, ('0x' || substr(md5('0:customer:' || id), 1, 15))::BIGINT % n AS place,
             ('0x' || substr(md5('0:order_date:' || id), 1, 15))::BIGINT % 366 AS age,
             ('0x' || substr(md5('0:status:' || id), 1, 15))::BIGINT % 3 AS status
      FROM i)
SELECT d.id, c.id AS customer_id, DATE '2026-01-01' - CAST(age AS INTEGER) AS order_date,
       ['completed', 'cancelled', 'processing'][status + 1] AS status
FROM d JOIN c USING (place)
