-- Orders and share per status as stored.
SELECT order_status, COUNT(*) AS total_orders,
       CAST((20000 * COUNT(*) + SUM(COUNT(*)) OVER ()) // (2 * SUM(COUNT(*)) OVER ()) AS DECIMAL(38,0)) * 0.01 AS pct
FROM shop_orders GROUP BY order_status ORDER BY total_orders DESC, order_status NULLS FIRST
