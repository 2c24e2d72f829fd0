-- Top 20 sellers by delivered revenue over item x review rows, with rank and quartile.
WITH a AS (
  SELECT i.seller_id, s.seller_state, o.order_id, i.price, r.review_score
  FROM order_items i
  JOIN shop_orders o ON i.order_id = o.order_id
  JOIN sellers s ON i.seller_id = s.seller_id
  LEFT JOIN order_reviews r ON o.order_id = r.order_id
  WHERE o.order_status = 'delivered'
), m AS (
  SELECT seller_id, seller_state, SUM(price) AS total_revenue, COUNT(DISTINCT order_id) AS total_orders,
         CAST((2 * CAST(SUM(price * 100) AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) * 0.01 AS avg_order_value,
         CAST((200 * CAST(SUM(review_score) AS HUGEINT) + COUNT(review_score)) // NULLIF(2 * COUNT(review_score), 0) AS DECIMAL(38,0)) * 0.01 AS avg_review_score
  FROM a GROUP BY seller_id, seller_state HAVING COUNT(DISTINCT order_id) >= 10
)
SELECT seller_id, seller_state, total_revenue, total_orders, avg_order_value, avg_review_score,
       RANK() OVER (ORDER BY total_revenue DESC) AS revenue_rank,
       CAST(NTILE(4) OVER (ORDER BY total_revenue DESC, seller_id) AS INTEGER) AS revenue_quartile
FROM m ORDER BY revenue_rank, seller_id LIMIT 20
