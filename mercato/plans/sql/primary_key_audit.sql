-- NULL and surplus primary keys of the seven keyed tables.
SELECT 'customers' AS table_name, COUNT(*) - COUNT(customer_id) AS null_keys, COUNT(customer_id) - COUNT(DISTINCT customer_id) AS duplicate_keys FROM customers
UNION ALL SELECT 'shop_orders', COUNT(*) - COUNT(order_id), COUNT(order_id) - COUNT(DISTINCT order_id) FROM shop_orders
UNION ALL SELECT 'order_items', SUM(CASE WHEN order_id IS NULL OR order_item_id IS NULL THEN 1 ELSE 0 END),
          SUM(CASE WHEN order_id IS NOT NULL AND order_item_id IS NOT NULL THEN 1 ELSE 0 END) - COUNT(DISTINCT (order_id, order_item_id)) FILTER (WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL) FROM order_items
UNION ALL SELECT 'order_payments', SUM(CASE WHEN order_id IS NULL OR payment_sequential IS NULL THEN 1 ELSE 0 END),
          SUM(CASE WHEN order_id IS NOT NULL AND payment_sequential IS NOT NULL THEN 1 ELSE 0 END) - COUNT(DISTINCT (order_id, payment_sequential)) FILTER (WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL) FROM order_payments
UNION ALL SELECT 'products', COUNT(*) - COUNT(product_id), COUNT(product_id) - COUNT(DISTINCT product_id) FROM products
UNION ALL SELECT 'sellers', COUNT(*) - COUNT(seller_id), COUNT(seller_id) - COUNT(DISTINCT seller_id) FROM sellers
UNION ALL SELECT 'product_category_translation', COUNT(*) - COUNT(product_category_name), COUNT(product_category_name) - COUNT(DISTINCT product_category_name) FROM product_category_translation
