-- Earliest and latest stored order date.
SELECT MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date FROM shop_orders
