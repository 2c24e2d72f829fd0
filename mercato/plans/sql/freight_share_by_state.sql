-- Per customer state, freight share of items plus freight, mean freight per order, mean
-- delivery days and late share, over arrived orders with items (items summed per order first).
WITH it AS (
  SELECT order_id, COUNT(*) AS k, SUM(price) AS p, SUM(freight_value) AS f FROM order_items GROUP BY order_id
), a AS (
  SELECT c.customer_state AS state, it.p, it.f,
         epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp) AS d_us,
         o.order_delivered_customer_date > o.order_estimated_delivery_date AS late
  FROM shop_orders o
  JOIN it ON o.order_id = it.order_id
  JOIN customers c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
), s AS (
  SELECT state, COUNT(*) AS n, SUM(p) AS p, SUM(f) AS f,
         CAST(SUM(f) * 100 AS HUGEINT) AS fc, CAST((SUM(p) + SUM(f)) * 100 AS HUGEINT) AS tc,
         CAST(SUM(d_us) AS HUGEINT) AS d, COUNT(d_us) AS dn, SUM(CASE WHEN late THEN 1 ELSE 0 END) AS late
  FROM a GROUP BY state
)
SELECT state, n AS total_orders, p AS items_value, f AS freight_value,
       CAST(SIGN(fc) * SIGN(tc) * ((20000 * ABS(fc) + ABS(tc)) // NULLIF(2 * ABS(tc), 0)) AS DECIMAL(38,0)) * 0.01 AS freight_share_pct,
       CAST(SIGN(fc) * ((2 * ABS(fc) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS avg_freight_per_order,
       CAST(SIGN(d) * ((2 * ABS(d) + 864000000 * dn) // NULLIF(2 * 864000000 * dn, 0)) AS DECIMAL(38,0)) * 0.01 AS avg_delivery_days,
       CAST((20000 * late + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS late_pct
FROM s
ORDER BY freight_share_pct DESC NULLS LAST, state NULLS FIRST
