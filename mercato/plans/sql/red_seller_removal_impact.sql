-- What removing all Red sellers would change in each category.
WITH a AS (
  SELECT i.seller_id, s.seller_state, o.order_id, i.price, r.review_score,
         o.order_delivered_customer_date > o.order_estimated_delivery_date AS late
  FROM order_items i
  JOIN shop_orders o ON i.order_id = o.order_id
  JOIN sellers s ON i.seller_id = s.seller_id
  LEFT JOIN order_reviews r ON o.order_id = r.order_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
), m AS (
  SELECT seller_id, seller_state, COUNT(DISTINCT order_id) AS total_orders, SUM(price) AS total_revenue,
         CAST((200 * CAST(SUM(review_score) AS HUGEINT) + COUNT(review_score)) // NULLIF(2 * COUNT(review_score), 0) AS DECIMAL(38,0)) * 0.01 AS avg_review_score,
         CAST((20000 * SUM(CASE WHEN late THEN 1 ELSE 0 END) + COUNT(DISTINCT order_id)) // (2 * COUNT(DISTINCT order_id)) AS DECIMAL(38,0)) * 0.01 AS late_delivery_pct
  FROM a GROUP BY seller_id, seller_state HAVING COUNT(DISTINCT order_id) >= 10
), red AS (
  SELECT seller_id FROM m
  WHERE NOT (coalesce(avg_review_score, 0) >= 3.0 AND late_delivery_pct <= 20) AND NOT (coalesce(avg_review_score, 0) >= 4.0 AND late_delivery_pct <= 10)
), kept AS (
  SELECT order_id, review_score FROM order_reviews
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST,
    review_score DESC NULLS LAST, review_comment_title NULLS LAST, review_comment_message NULLS LAST, review_id) = 1
), items AS (
  SELECT coalesce(product_category_name_english, product_category_name, 'Uncategorised') AS category, order_id, product_id, price,
         seller_id IN (SELECT seller_id FROM red) AS is_red,
         coalesce(order_delivered_customer_date > order_estimated_delivery_date, FALSE) AS late, review_score
  FROM order_items JOIN shop_orders USING (order_id) JOIN products USING (product_id)
  LEFT JOIN product_category_translation USING (product_category_name) LEFT JOIN kept USING (order_id)
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
), orders AS (
  SELECT category, order_id, late, review_score, bool_and(is_red) AS gone FROM items GROUP BY ALL
), by_order AS (
  SELECT category, CAST(count(*) AS HUGEINT) AS n, CAST(count(*) FILTER (WHERE late) AS HUGEINT) AS late,
         CAST(count(*) FILTER (WHERE NOT gone) AS HUGEINT) AS n2, CAST(count(*) FILTER (WHERE late AND NOT gone) AS HUGEINT) AS late2,
         CAST(sum(review_score) AS HUGEINT) AS s, count(review_score) AS k,
         CAST(sum(review_score) FILTER (WHERE NOT gone) AS HUGEINT) AS s2, count(review_score) FILTER (WHERE NOT gone) AS k2
  FROM orders GROUP BY category
), by_item AS (
  SELECT category, sum(price) AS revenue, coalesce(sum(price) FILTER (WHERE is_red), 0) AS red_revenue,
         count(DISTINCT product_id) AS products, count(DISTINCT product_id) - count(DISTINCT CASE WHEN NOT is_red THEN product_id END) AS products_lost
  FROM items GROUP BY category
)
SELECT category, revenue, red_revenue,
       CAST((CAST(20000 * 100 * red_revenue AS HUGEINT) + CAST(100 * revenue AS HUGEINT)) // nullif(2 * CAST(100 * revenue AS HUGEINT), 0) AS DECIMAL(38, 0)) * 0.01 AS red_revenue_pct,
       products, products_lost,
       CAST((20000 * late + n) // (2 * n) AS DECIMAL(38, 0)) * 0.01 AS late_pct,
       CAST((20000 * late2 + n2) // nullif(2 * n2, 0) AS DECIMAL(38, 0)) * 0.01 AS late_pct_after,
       CAST((200 * s + k) // nullif(2 * k, 0) AS DECIMAL(38, 0)) * 0.01 AS avg_review_score,
       CAST((200 * s2 + k2) // nullif(2 * k2, 0) AS DECIMAL(38, 0)) * 0.01 AS avg_review_after
FROM by_item JOIN by_order USING (category)
