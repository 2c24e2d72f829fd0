-- Delivery time and late share per (seller state, customer state) over distinct order-state triples.
WITH t AS (
  SELECT DISTINCT o.order_id, s.seller_state, c.customer_state,
         epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp) AS d_us,
         o.order_delivered_customer_date > o.order_estimated_delivery_date AS late
  FROM shop_orders o
  JOIN order_items i ON o.order_id = i.order_id
  JOIN sellers s ON i.seller_id = s.seller_id
  JOIN customers c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
), g AS (
  SELECT seller_state, customer_state, COUNT(*) AS orders, CAST(SUM(d_us) AS HUGEINT) AS d,
         SUM(CASE WHEN late THEN 1 ELSE 0 END) AS late
  FROM t GROUP BY seller_state, customer_state
)
SELECT seller_state, customer_state, orders,
       CAST(SIGN(d) * ((2 * ABS(d) + 864000000 * orders) // (2 * 864000000 * orders)) AS DECIMAL(38,0)) * 0.01 AS avg_delivery_days,
       CAST((20000 * late + orders) // (2 * orders) AS DECIMAL(38,0)) * 0.01 AS late_pct
FROM g
