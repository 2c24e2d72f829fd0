-- Revenue and freight over all items; average order value is revenue per order.
SELECT SUM(price) AS total,
       SUM(freight_value) AS total_freight,
       CAST((2 * CAST(SUM(price * 100) AS HUGEINT) + COUNT(DISTINCT order_id)) // NULLIF(2 * COUNT(DISTINCT order_id), 0) AS DECIMAL(38,0)) * 0.01 AS avg_order_value,
       COUNT(DISTINCT order_id) AS total_orders,
       COUNT(DISTINCT seller_id) AS active_sellers
FROM order_items
