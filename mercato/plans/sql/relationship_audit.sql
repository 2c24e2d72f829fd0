-- Declared foreign keys and child rows whose non-NULL key has no parent.
SELECT 'fk_orders_customers' AS constraint_name, 'shop_orders' AS table_name, 'customer_id' AS column_name, 'customers' AS referenced_table,
       (SELECT COUNT(*) FROM shop_orders x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS violations
UNION ALL SELECT 'fk_items_orders', 'order_items', 'order_id', 'shop_orders',
       (SELECT COUNT(*) FROM order_items x WHERE x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))
UNION ALL SELECT 'fk_items_products', 'order_items', 'product_id', 'products',
       (SELECT COUNT(*) FROM order_items x WHERE x.product_id IS NOT NULL AND x.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
UNION ALL SELECT 'fk_items_sellers', 'order_items', 'seller_id', 'sellers',
       (SELECT COUNT(*) FROM order_items x WHERE x.seller_id IS NOT NULL AND x.seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL))
UNION ALL SELECT 'fk_payments_orders', 'order_payments', 'order_id', 'shop_orders',
       (SELECT COUNT(*) FROM order_payments x WHERE x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))
UNION ALL SELECT 'fk_reviews_orders', 'order_reviews', 'order_id', 'shop_orders',
       (SELECT COUNT(*) FROM order_reviews x WHERE x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))
