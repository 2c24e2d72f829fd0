-- Histogram of purchase-to-delivery days of arrived orders.
WITH a AS (
  SELECT (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS d
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
), b AS (
  SELECT CASE WHEN d <= 7 THEN '1. Within 1 week' WHEN d <= 14 THEN '2. 1-2 weeks'
              WHEN d <= 21 THEN '3. 2-3 weeks' WHEN d <= 30 THEN '4. 3-4 weeks'
              ELSE '5. Over 1 month' END AS delivery_bucket, COUNT(*) AS orders
  FROM a GROUP BY 1
)
SELECT delivery_bucket, orders,
       CAST((20000 * orders + SUM(orders) OVER ()) // (2 * SUM(orders) OVER ()) AS DECIMAL(38,0)) * 0.01 AS pct
FROM b ORDER BY delivery_bucket
