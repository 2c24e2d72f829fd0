-- First and last purchase time and months with an order.
SELECT MIN(order_purchase_timestamp) AS first_order, MAX(order_purchase_timestamp) AS last_order,
       COUNT(DISTINCT date_trunc('month', order_purchase_timestamp)) AS months_covered
FROM shop_orders
