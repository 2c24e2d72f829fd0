-- Top 10 customer states by mean delivery days of arrived orders.
WITH a AS (
  SELECT c.customer_state AS state, o.order_id,
         epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS d_us,
         epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp) AS e_us,
         epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date) AS v_us,
         order_delivered_customer_date > order_estimated_delivery_date AS late
  FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
), s AS (
  SELECT state, COUNT(DISTINCT order_id) AS total_orders, COUNT(*) AS n,
         CAST(SUM(d_us) AS HUGEINT) AS d, COUNT(d_us) AS dn, CAST(SUM(e_us) AS HUGEINT) AS e, COUNT(e_us) AS en,
         CAST(SUM(v_us) AS HUGEINT) AS v, COUNT(v_us) AS vn, SUM(CASE WHEN late THEN 1 ELSE 0 END) AS late
  FROM a GROUP BY state
)
SELECT state, total_orders,
       CAST(SIGN(d) * ((2 * ABS(d) + 864000000 * dn) // NULLIF(2 * 864000000 * dn, 0)) AS DECIMAL(38,0)) * 0.01 AS avg_delivery_days,
       CAST(SIGN(e) * ((2 * ABS(e) + 864000000 * en) // NULLIF(2 * 864000000 * en, 0)) AS DECIMAL(38,0)) * 0.01 AS avg_estimated_days,
       CAST(SIGN(v) * ((2 * ABS(v) + 864000000 * vn) // NULLIF(2 * 864000000 * vn, 0)) AS DECIMAL(38,0)) * 0.01 AS avg_days_vs_estimate,
       CAST((20000 * late + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS late_pct
FROM s
ORDER BY avg_delivery_days DESC, state NULLS FIRST
LIMIT 10
