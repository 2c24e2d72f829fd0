-- Delivered revenue, orders and mean item price per purchase month.
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
       SUM(i.price) AS monthly_revenue,
       COUNT(DISTINCT o.order_id) AS orders,
       CAST((2 * CAST(SUM(i.price * 100) AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) * 0.01 AS avg_item_price
FROM shop_orders o JOIN order_items i ON i.order_id = o.order_id
WHERE o.order_status = 'delivered'
GROUP BY 1
ORDER BY 1
