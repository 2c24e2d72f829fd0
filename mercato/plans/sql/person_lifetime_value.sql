-- One row per person with delivered orders.
SELECT c.customer_unique_id, COUNT(DISTINCT o.order_id) AS orders, COUNT(DISTINCT c.customer_id) AS customer_records,
       COUNT(i.order_id) AS items, CAST(COALESCE(SUM(i.price), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(COALESCE(SUM(i.freight_value), 0) AS DECIMAL(38,2)) AS freight,
       MIN(o.order_purchase_timestamp) AS first_purchase, MAX(o.order_purchase_timestamp) AS last_purchase
FROM customers c JOIN shop_orders o ON c.customer_id = o.customer_id
LEFT JOIN order_items i ON o.order_id = i.order_id
WHERE o.order_status = 'delivered' AND c.customer_unique_id IS NOT NULL
GROUP BY c.customer_unique_id
