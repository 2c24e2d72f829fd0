-- Arrived orders per purchase month: on time, late, on-time share and mean days.
WITH a AS (
  SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
         epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS d_us,
         order_delivered_customer_date <= order_estimated_delivery_date AS on_time,
         order_delivered_customer_date > order_estimated_delivery_date AS late
  FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
), s AS (
  SELECT month, COUNT(*) AS orders, SUM(CASE WHEN on_time THEN 1 ELSE 0 END) AS on_time,
         SUM(CASE WHEN late THEN 1 ELSE 0 END) AS late, CAST(SUM(d_us) AS HUGEINT) AS d
  FROM a GROUP BY month
)
SELECT month, orders, CAST(on_time AS BIGINT) AS on_time, CAST(late AS BIGINT) AS late,
       CAST((20000 * on_time + orders) // (2 * orders) AS DECIMAL(38,0)) * 0.01 AS on_time_pct,
       CAST(SIGN(d) * ((2 * ABS(d) + 864000000 * orders) // (2 * 864000000 * orders)) AS DECIMAL(38,0)) * 0.01 AS avg_delivery_days
FROM s ORDER BY month
