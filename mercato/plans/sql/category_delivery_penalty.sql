-- Per category, review outcomes of on-time versus late arrived orders; each (category, order)
-- pair counts once with every review row of the order.
WITH co AS (
  SELECT DISTINCT COALESCE(t.product_category_name_english, p.product_category_name, 'Uncategorised') AS category,
         o.order_id, o.order_delivered_customer_date > o.order_estimated_delivery_date AS late
  FROM shop_orders o
  JOIN order_items i ON o.order_id = i.order_id
  JOIN products p ON i.product_id = p.product_id
  LEFT JOIN product_category_translation t ON p.product_category_name = t.product_category_name
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    AND o.order_estimated_delivery_date IS NOT NULL
), s AS (
  SELECT co.category,
         SUM(CASE WHEN NOT co.late THEN 1 ELSE 0 END) AS on_n,
         CAST(SUM(CASE WHEN NOT co.late THEN r.review_score END) AS HUGEINT) AS on_ss,
         COUNT(CASE WHEN NOT co.late THEN r.review_score END) AS on_sn,
         SUM(CASE WHEN NOT co.late AND r.review_score <= 2 THEN 1 ELSE 0 END) AS on_neg,
         SUM(CASE WHEN co.late THEN 1 ELSE 0 END) AS late_n,
         CAST(SUM(CASE WHEN co.late THEN r.review_score END) AS HUGEINT) AS late_ss,
         COUNT(CASE WHEN co.late THEN r.review_score END) AS late_sn,
         SUM(CASE WHEN co.late AND r.review_score <= 2 THEN 1 ELSE 0 END) AS late_neg
  FROM co JOIN order_reviews r ON co.order_id = r.order_id
  GROUP BY co.category
), v AS (
  SELECT category, on_n AS on_time_reviews, late_n AS late_reviews,
         CAST((200 * on_ss + on_sn) // NULLIF(2 * on_sn, 0) AS DECIMAL(38,0)) * 0.01 AS on_time_avg_score,
         CAST((200 * late_ss + late_sn) // NULLIF(2 * late_sn, 0) AS DECIMAL(38,0)) * 0.01 AS late_avg_score,
         CAST((20000 * on_neg + on_n) // NULLIF(2 * on_n, 0) AS DECIMAL(38,0)) * 0.01 AS on_time_negative_pct,
         CAST((20000 * late_neg + late_n) // NULLIF(2 * late_n, 0) AS DECIMAL(38,0)) * 0.01 AS late_negative_pct
  FROM s
)
SELECT *, on_time_avg_score - late_avg_score AS score_gap
FROM v ORDER BY score_gap DESC NULLS LAST, category
