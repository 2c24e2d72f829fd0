-- Late orders per seller, by who was late.
WITH units AS (
    SELECT seller_id, order_id, max(shipping_limit_date) AS deadline
    FROM order_items GROUP BY seller_id, order_id
), judged AS (
    SELECT seller_id, deadline, order_delivered_carrier_date AS sent,
           coalesce(order_delivered_customer_date > order_estimated_delivery_date, FALSE) AS late
    FROM units JOIN shop_orders USING (order_id)
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
), counted AS (
    SELECT seller_id, count(*) AS orders,
           count(*) FILTER (WHERE late) AS late_orders,
           count(*) FILTER (WHERE late AND sent > deadline) AS late_by_seller,
           count(*) FILTER (WHERE late AND sent <= deadline) AS late_by_carrier,
           count(*) FILTER (WHERE late AND sent IS NULL) AS late_unknown
    FROM judged GROUP BY seller_id
)
SELECT *, CAST((20000 * late_by_seller + orders) // (2 * orders) AS DECIMAL(38, 0)) * 0.01 AS seller_fault_pct
FROM counted
