-- Orders whose lifecycle timestamps contradict each other or their status.
SELECT order_id, 'approved_before_purchase' AS anomaly, order_status FROM shop_orders WHERE order_approved_at < order_purchase_timestamp
UNION ALL SELECT order_id, 'carrier_before_approval', order_status FROM shop_orders WHERE order_delivered_carrier_date < order_approved_at
UNION ALL SELECT order_id, 'delivered_before_carrier', order_status FROM shop_orders WHERE order_delivered_customer_date < order_delivered_carrier_date
UNION ALL SELECT order_id, 'delivered_before_purchase', order_status FROM shop_orders WHERE order_delivered_customer_date < order_purchase_timestamp
UNION ALL SELECT order_id, 'delivered_date_not_delivered', order_status FROM shop_orders WHERE order_delivered_customer_date IS NOT NULL AND order_status IS DISTINCT FROM 'delivered'
UNION ALL SELECT order_id, 'delivered_without_date', order_status FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
