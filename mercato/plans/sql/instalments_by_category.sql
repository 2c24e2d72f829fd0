-- Per category, orders, mean largest instalment count per order, share paid in more than one
-- instalment, paid value and mean paid value per order; each (category, order) pair once.
WITH co AS (
  SELECT DISTINCT COALESCE(t.product_category_name_english, p.product_category_name, 'Uncategorised') AS category,
         i.order_id
  FROM order_items i
  JOIN products p ON i.product_id = p.product_id
  LEFT JOIN product_category_translation t ON p.product_category_name = t.product_category_name
), pay AS (
  SELECT order_id, MAX(payment_installments) AS inst, SUM(payment_value) AS v
  FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id
), s AS (
  SELECT co.category, COUNT(*) AS n, CAST(SUM(pay.inst) AS HUGEINT) AS si, COUNT(pay.inst) AS ni,
         SUM(CASE WHEN pay.inst > 1 THEN 1 ELSE 0 END) AS multi, SUM(pay.v) AS v, CAST(SUM(pay.v) * 100 AS HUGEINT) AS vc
  FROM co JOIN pay ON co.order_id = pay.order_id
  GROUP BY co.category
)
SELECT category, n AS orders,
       CAST(SIGN(si) * ((200 * ABS(si) + ni) // NULLIF(2 * ni, 0)) AS DECIMAL(38,0)) * 0.01 AS avg_instalments,
       CAST((20000 * multi + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS multi_instalment_pct,
       v AS paid_value,
       CAST(SIGN(vc) * ((2 * ABS(vc) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS avg_paid_per_order
FROM s
ORDER BY orders DESC, category
