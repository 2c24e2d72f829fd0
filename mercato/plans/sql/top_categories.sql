-- Top 10 categories by delivered revenue.
SELECT COALESCE(t.product_category_name_english, p.product_category_name, 'Uncategorised') AS category,
       SUM(i.price) AS revenue,
       COUNT(DISTINCT i.order_id) AS orders,
       CAST((2 * CAST(SUM(i.price * 100) AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) * 0.01 AS avg_price,
       COUNT(DISTINCT i.seller_id) AS sellers
FROM order_items i
JOIN products p ON i.product_id = p.product_id
LEFT JOIN product_category_translation t ON p.product_category_name = t.product_category_name
JOIN shop_orders o ON i.order_id = o.order_id
WHERE o.order_status = 'delivered'
GROUP BY 1
ORDER BY revenue DESC, category
LIMIT 10
