-- Review quality of the 10 categories with most delivered orders, over item x review rows.
WITH a AS (
  SELECT COALESCE(t.product_category_name_english, p.product_category_name, 'Uncategorised') AS category,
         o.order_id, r.review_score
  FROM shop_orders o
  JOIN order_items i ON o.order_id = i.order_id
  JOIN products p ON i.product_id = p.product_id
  LEFT JOIN product_category_translation t ON p.product_category_name = t.product_category_name
  JOIN order_reviews r ON o.order_id = r.order_id
  WHERE o.order_status = 'delivered'
), s AS (
  SELECT category, CAST(SUM(review_score) AS HUGEINT) AS ss, COUNT(review_score) AS sn,
         COUNT(DISTINCT order_id) AS total_orders, SUM(CASE WHEN review_score <= 2 THEN 1 ELSE 0 END) AS neg, COUNT(*) AS n
  FROM a GROUP BY category
)
SELECT category,
       CAST((200 * ss + sn) // NULLIF(2 * sn, 0) AS DECIMAL(38,0)) * 0.01 AS avg_review_score,
       total_orders, CAST(neg AS BIGINT) AS negative_reviews,
       CAST((20000 * neg + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS negative_pct
FROM s ORDER BY total_orders DESC, category LIMIT 10
