-- Per health tier: counts and unweighted means of the rounded seller values.
WITH a AS (
  SELECT i.seller_id, s.seller_state, o.order_id, i.price, r.review_score,
         o.order_delivered_customer_date > o.order_estimated_delivery_date AS late
  FROM order_items i
  JOIN shop_orders o ON i.order_id = o.order_id
  JOIN sellers s ON i.seller_id = s.seller_id
  LEFT JOIN order_reviews r ON o.order_id = r.order_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
), m AS (
  SELECT seller_id, COUNT(DISTINCT order_id) AS total_orders, SUM(price) AS total_revenue,
         (200 * CAST(SUM(review_score) AS HUGEINT) + COUNT(review_score)) // NULLIF(2 * COUNT(review_score), 0) AS score_h,
         (20000 * SUM(CASE WHEN late THEN 1 ELSE 0 END) + COUNT(DISTINCT order_id)) // (2 * COUNT(DISTINCT order_id)) AS late_h
  FROM a GROUP BY seller_id, seller_state HAVING COUNT(DISTINCT order_id) >= 10
), t AS (
  SELECT *, CASE WHEN score_h >= 400 AND late_h <= 1000 THEN 'Green'
                 WHEN score_h >= 300 AND late_h <= 2000 THEN 'Yellow' ELSE 'Red' END AS health_status
  FROM m
)
SELECT health_status, COUNT(*) AS seller_count,
       CAST((2 * 10 * SUM(total_orders) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) * 0.1 AS avg_orders,
       CAST((2 * CAST(SUM(total_revenue * 100) AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) * 0.01 AS avg_revenue,
       CAST((2 * SUM(score_h) + COUNT(score_h)) // NULLIF(2 * COUNT(score_h), 0) AS DECIMAL(38,0)) * 0.01 AS avg_review,
       CAST((2 * SUM(late_h) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) * 0.01 AS avg_late_pct,
       SUM(total_revenue) AS total_group_revenue
FROM t GROUP BY health_status
ORDER BY CASE health_status WHEN 'Green' THEN 1 WHEN 'Yellow' THEN 2 ELSE 3 END
