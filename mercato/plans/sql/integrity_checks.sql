-- Orphan counts; a NULL child key is an orphan.
SELECT 'items_without_order' AS check_name, COUNT(*) AS count FROM order_items i LEFT JOIN shop_orders o ON i.order_id = o.order_id WHERE o.order_id IS NULL
UNION ALL SELECT 'items_without_product', COUNT(*) FROM order_items i LEFT JOIN products p ON i.product_id = p.product_id WHERE p.product_id IS NULL
UNION ALL SELECT 'items_without_seller', COUNT(*) FROM order_items i LEFT JOIN sellers s ON i.seller_id = s.seller_id WHERE s.seller_id IS NULL
UNION ALL SELECT 'payments_without_order', COUNT(*) FROM order_payments x LEFT JOIN shop_orders o ON x.order_id = o.order_id WHERE o.order_id IS NULL
UNION ALL SELECT 'reviews_without_order', COUNT(*) FROM order_reviews r LEFT JOIN shop_orders o ON r.order_id = o.order_id WHERE o.order_id IS NULL
UNION ALL SELECT 'orders_without_customer', COUNT(*) FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id WHERE c.customer_id IS NULL
UNION ALL SELECT 'untranslated_products', COUNT(*) FROM products p LEFT JOIN product_category_translation t ON p.product_category_name = t.product_category_name
          WHERE p.product_category_name IS NOT NULL AND t.product_category_name IS NULL
