-- Delivery speed and punctuality over arrived orders.
WITH a AS (
  SELECT epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS d_us,
         epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp) AS e_us,
         order_delivered_customer_date <= order_estimated_delivery_date AS on_time,
         order_delivered_customer_date > order_estimated_delivery_date AS late
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
), s AS (
  SELECT CAST(SUM(d_us) AS HUGEINT) AS d, COUNT(d_us) AS dn, CAST(SUM(e_us) AS HUGEINT) AS e, COUNT(e_us) AS en,
         COUNT(*) AS total, SUM(CASE WHEN on_time THEN 1 ELSE 0 END) AS on_time, SUM(CASE WHEN late THEN 1 ELSE 0 END) AS late
  FROM a
)
SELECT CAST(SIGN(d) * ((2 * ABS(d) + 864000000 * dn) // NULLIF(2 * 864000000 * dn, 0)) AS DECIMAL(38,0)) * 0.01 AS avg_delivery_days,
       CAST(SIGN(e) * ((2 * ABS(e) + 864000000 * en) // NULLIF(2 * 864000000 * en, 0)) AS DECIMAL(38,0)) * 0.01 AS avg_estimated_days,
       total AS total_delivered,
       CAST(on_time AS BIGINT) AS on_time,
       CAST(late AS BIGINT) AS late,
       CAST((20000 * on_time + total) // NULLIF(2 * total, 0) AS DECIMAL(38,0)) * 0.01 AS on_time_pct
FROM s
