-- Orders, payment rows and paid value per purchase month, payment type and instalment count,
-- with the share of the month's value; repeated payment rows and order rows count once.
WITH p AS (SELECT DISTINCT * FROM order_payments),
o AS (SELECT DISTINCT order_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month FROM shop_orders),
s AS (
  SELECT o.month, p.payment_type, p.payment_installments, COUNT(DISTINCT p.order_id) AS orders,
         COUNT(*) AS payment_rows, SUM(p.payment_value) AS v
  FROM p JOIN o ON p.order_id = o.order_id
  GROUP BY o.month, p.payment_type, p.payment_installments
), t AS (
  SELECT *, CAST(v * 100 AS HUGEINT) AS vc, CAST(SUM(v) OVER (PARTITION BY month) * 100 AS HUGEINT) AS tc FROM s
)
SELECT month, payment_type, payment_installments, orders, payment_rows, v AS payment_value,
       CAST(SIGN(vc) * SIGN(tc) * ((20000 * ABS(vc) + ABS(tc)) // NULLIF(2 * ABS(tc), 0)) AS DECIMAL(38,0)) * 0.01 AS value_share_pct
FROM t
ORDER BY month NULLS FIRST, payment_type NULLS FIRST, payment_installments NULLS FIRST
