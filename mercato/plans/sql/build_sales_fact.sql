-- One row per sold item with the facts of its order, customer, product, seller and reviews.
WITH scores AS (
    SELECT order_id, CAST((200 * CAST(sum(review_score) AS HUGEINT) + count(review_score)) // nullif(2 * count(review_score), 0) AS DECIMAL(38, 0)) * 0.01 AS score
    FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY order_id
)
SELECT order_id, order_item_id, order_status, order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date,
       customer_unique_id, customer_state, product_id,
       coalesce(product_category_name_english, product_category_name, 'Uncategorised') AS category,
       seller_id, seller_state, price, freight_value,
       order_delivered_customer_date > order_estimated_delivery_date AS is_late, score AS order_review_score
FROM order_items JOIN shop_orders USING (order_id) LEFT JOIN customers USING (customer_id) LEFT JOIN products USING (product_id)
LEFT JOIN product_category_translation USING (product_category_name) LEFT JOIN sellers USING (seller_id) LEFT JOIN scores USING (order_id)
