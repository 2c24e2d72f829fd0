-- Top 10 customer states by delivered revenue; avg_order_value is the mean item price.
SELECT c.customer_state AS state,
       COUNT(DISTINCT o.order_id) AS orders,
       SUM(i.price) AS revenue,
       CAST((2 * CAST(SUM(i.price * 100) AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) * 0.01 AS avg_order_value
FROM shop_orders o
JOIN customers c ON o.customer_id = c.customer_id
JOIN order_items i ON o.order_id = i.order_id
WHERE o.order_status = 'delivered'
GROUP BY 1
ORDER BY revenue DESC, state NULLS FIRST
LIMIT 10
