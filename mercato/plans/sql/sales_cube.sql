-- The dashboard's measures for every subset of month, category and state.
WITH sold AS (
    SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
           coalesce(t.product_category_name_english, p.product_category_name, 'Uncategorised') AS category,
           c.customer_state AS state, i.price, o.order_id, c.customer_unique_id, i.seller_id,
           o.order_delivered_customer_date > o.order_estimated_delivery_date AS late
    FROM order_items i
    JOIN shop_orders o USING (order_id) JOIN customers c USING (customer_id) JOIN products p USING (product_id)
    LEFT JOIN product_category_translation t USING (product_category_name)
    WHERE o.order_status = 'delivered'
), totals AS (
    SELECT coalesce(nullif(concat_ws(',', CASE grouping(month) WHEN 0 THEN 'month' END, CASE grouping(category) WHEN 0 THEN 'category' END,
                                     CASE grouping(state) WHEN 0 THEN 'state' END), ''), 'all') AS level,
           month, category, state, sum(price) AS revenue, count(DISTINCT order_id) AS orders,
           count(DISTINCT customer_unique_id) AS persons, count(DISTINCT seller_id) AS sellers,
           count(DISTINCT CASE WHEN late THEN order_id END) AS late_orders
    FROM sold GROUP BY CUBE (month, category, state)
)
SELECT *, CAST((200 * CAST(revenue * 100 AS HUGEINT) + 100 * orders) // (200 * orders) AS DECIMAL(38, 0)) * 0.01 AS avg_order_value
FROM totals WHERE orders > 0
