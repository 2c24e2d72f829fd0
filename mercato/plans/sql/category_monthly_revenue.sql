-- Delivered revenue per month and category, and the category's share of its month.
WITH cells AS (
    SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
           coalesce(product_category_name_english, product_category_name, 'Uncategorised') AS category,
           sum(price) AS revenue, count(*) AS items, count(DISTINCT order_id) AS orders
    FROM order_items JOIN shop_orders USING (order_id) JOIN products USING (product_id) LEFT JOIN product_category_translation USING (product_category_name)
    WHERE order_status = 'delivered' GROUP BY ALL
), cents AS (
    SELECT *, CAST(100 * revenue AS HUGEINT) AS c, CAST(100 * sum(revenue) OVER (PARTITION BY month) AS HUGEINT) AS t FROM cells
)
SELECT month, category, revenue, items, orders, CAST((20000 * c + t) // nullif(2 * t, 0) AS DECIMAL(38, 0)) * 0.01 AS month_share_pct
FROM cents
