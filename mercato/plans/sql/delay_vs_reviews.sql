-- Review outcomes by delay bucket over arrived orders and every review row.
WITH a AS (
  SELECT (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date)) / 86400000000.0 AS d,
         r.review_score
  FROM shop_orders o JOIN order_reviews r ON o.order_id = r.order_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
), s AS (
  SELECT CASE WHEN d <= -7 THEN '1. 7+ days early' WHEN d <= 0 THEN '2. On time or early'
              WHEN d <= 7 THEN '3. Up to 7 days late' ELSE '4. 7+ days late' END AS delivery_status,
         COUNT(*) AS n, CAST(SUM(review_score) AS HUGEINT) AS ss, COUNT(review_score) AS sn,
         SUM(CASE WHEN review_score = 5 THEN 1 ELSE 0 END) AS five, SUM(CASE WHEN review_score <= 2 THEN 1 ELSE 0 END) AS neg
  FROM a GROUP BY 1
)
SELECT delivery_status, n AS orders,
       CAST((200 * ss + sn) // NULLIF(2 * sn, 0) AS DECIMAL(38,0)) * 0.01 AS avg_review_score,
       CAST((20000 * five + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS five_star_pct,
       CAST((20000 * neg + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS negative_pct
FROM s ORDER BY delivery_status
