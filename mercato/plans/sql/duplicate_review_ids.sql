-- Repeated review ids, their surplus rows, ids on several orders, and exact repeated rows.
WITH per_id AS (SELECT review_id, COUNT(*) AS n, COUNT(DISTINCT order_id) AS o FROM order_reviews GROUP BY review_id)
SELECT (SELECT COUNT(*) FROM order_reviews) AS total_rows,
       (SELECT COUNT(DISTINCT review_id) FROM order_reviews) AS distinct_ids,
       (SELECT COUNT(*) FROM per_id WHERE review_id IS NOT NULL AND n > 1) AS repeated_ids,
       (SELECT COUNT(*) FROM order_reviews) - (SELECT COUNT(DISTINCT review_id) FROM order_reviews) AS surplus_rows,
       (SELECT COUNT(*) FROM per_id WHERE review_id IS NOT NULL AND o > 1) AS ids_on_several_orders,
       (SELECT COUNT(*) FROM order_reviews) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS exact_repeat_rows
