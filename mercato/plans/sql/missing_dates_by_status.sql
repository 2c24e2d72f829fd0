-- Per status, orders lacking each lifecycle timestamp.
SELECT order_status, COUNT(*) AS orders,
       COUNT(*) - COUNT(order_approved_at) AS missing_approved,
       COUNT(*) - COUNT(order_delivered_carrier_date) AS missing_carrier,
       COUNT(*) - COUNT(order_delivered_customer_date) AS missing_delivered,
       COUNT(*) - COUNT(order_estimated_delivery_date) AS missing_estimate
FROM shop_orders GROUP BY order_status ORDER BY order_status NULLS FIRST
