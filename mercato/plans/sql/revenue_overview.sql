-- Revenue and freight over all items; the order total is averaged once per item row.
WITH t AS (SELECT order_id, SUM(price) AS order_total FROM order_items GROUP BY order_id)
SELECT SUM(i.price) AS total,
       SUM(i.freight_value) AS total_freight,
       CAST((2 * CAST(SUM(t.order_total * 100) AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) * 0.01 AS avg_order_value,
       COUNT(DISTINCT i.order_id) AS total_orders,
       COUNT(DISTINCT i.seller_id) AS active_sellers
FROM order_items i JOIN t ON t.order_id = i.order_id
