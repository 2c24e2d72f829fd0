-- Review rows per score with shares.
SELECT review_score, COUNT(*) AS total_reviews,
       CAST((20000 * COUNT(*) + SUM(COUNT(*)) OVER ()) // (2 * SUM(COUNT(*)) OVER ()) AS DECIMAL(38,0)) * 0.01 AS pct
FROM order_reviews GROUP BY review_score ORDER BY review_score DESC NULLS FIRST
