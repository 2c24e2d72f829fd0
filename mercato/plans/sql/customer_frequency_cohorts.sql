-- Persons segmented by delivered item rows.
WITH p AS (
  SELECT c.customer_unique_id, COUNT(o.order_id) AS n, SUM(i.price) AS spent,
         (2 * CAST(SUM(i.price * 100) AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS avg_h
  FROM customers c
  JOIN shop_orders o ON c.customer_id = o.customer_id
  JOIN order_items i ON o.order_id = i.order_id
  WHERE o.order_status = 'delivered'
  GROUP BY c.customer_unique_id
), g AS (
  SELECT CASE WHEN n = 1 THEN '1 order' WHEN n = 2 THEN '2 orders' WHEN n = 3 THEN '3 orders' ELSE '4+ orders' END AS frequency_segment,
         COUNT(*) AS customers, CAST(SUM(spent * 100) AS HUGEINT) AS spent_c, SUM(avg_h) AS avg_c
  FROM p GROUP BY 1
)
SELECT frequency_segment, customers,
       CAST((20000 * customers + SUM(customers) OVER ()) // (2 * SUM(customers) OVER ()) AS DECIMAL(38,0)) * 0.01 AS pct_of_customers,
       CAST((2 * spent_c + customers) // (2 * customers) AS DECIMAL(38,0)) * 0.01 AS avg_lifetime_value,
       CAST((2 * avg_c + customers) // (2 * customers) AS DECIMAL(38,0)) * 0.01 AS avg_order_value
FROM g ORDER BY frequency_segment
