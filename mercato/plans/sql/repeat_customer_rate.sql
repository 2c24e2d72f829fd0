-- Persons with more than one delivered order and with exactly one.
WITH p AS (
  SELECT c.customer_unique_id, COUNT(o.order_id) AS n
  FROM customers c JOIN shop_orders o ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered'
  GROUP BY c.customer_unique_id
), s AS (
  SELECT COUNT(DISTINCT customer_unique_id) AS total,
         SUM(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS rep, SUM(CASE WHEN n = 1 THEN 1 ELSE 0 END) AS single
  FROM p
)
SELECT total AS total_customers, CAST(rep AS BIGINT) AS repeat_customers,
       CAST((20000 * rep + total) // NULLIF(2 * total, 0) AS DECIMAL(38,0)) * 0.01 AS repeat_rate_pct,
       CAST(single AS BIGINT) AS single_customers,
       CAST((20000 * single + total) // NULLIF(2 * total, 0) AS DECIMAL(38,0)) * 0.01 AS single_rate_pct
FROM s
