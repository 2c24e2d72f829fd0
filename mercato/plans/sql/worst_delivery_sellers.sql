-- Sellers with at least 50 arrived orders and the highest share of late item rows.
WITH a AS (
  SELECT i.seller_id, o.order_id,
         epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS d_us,
         order_delivered_customer_date > order_estimated_delivery_date AS late
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
), s AS (
  SELECT seller_id, COUNT(DISTINCT order_id) AS total_orders, COUNT(*) AS n,
         SUM(CASE WHEN late THEN 1 ELSE 0 END) AS late_orders, CAST(SUM(d_us) AS HUGEINT) AS d
  FROM a GROUP BY seller_id HAVING COUNT(DISTINCT order_id) >= 50
)
SELECT seller_id, total_orders, CAST(late_orders AS BIGINT) AS late_orders,
       CAST((20000 * late_orders + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS late_pct,
       CAST(SIGN(d) * ((2 * ABS(d) + 864000000 * n) // (2 * 864000000 * n)) AS DECIMAL(38,0)) * 0.01 AS avg_delivery_days
FROM s
ORDER BY late_pct DESC, seller_id
LIMIT 10
