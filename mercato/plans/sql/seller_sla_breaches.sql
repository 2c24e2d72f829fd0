-- Periods in which over 20 % of a seller's orders of the last 90 days (ten or more) came late.
WITH served AS (
    SELECT DISTINCT seller_id, order_id, order_delivered_customer_date AS delivered,
           coalesce(order_delivered_customer_date > order_estimated_delivery_date, FALSE) AS late
    FROM order_items JOIN shop_orders USING (order_id)
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
), times AS (
    SELECT seller_id, delivered, count(*) AS orders, count(*) FILTER (WHERE late) AS late_orders FROM served GROUP BY ALL
), judged AS (
    SELECT t.seller_id, t.delivered, t.orders, t.late_orders, sum(w.orders) AS n, sum(w.late_orders) AS n_late,
           sum(w.orders) >= 10 AND sum(w.late_orders) > 0.2 * sum(w.orders) AS breach
    FROM times t JOIN times w ON w.seller_id = t.seller_id AND w.delivered <= t.delivered AND w.delivered > t.delivered - INTERVAL 90 DAYS
    GROUP BY ALL
), placed AS (
    SELECT *, lead(delivered) OVER (PARTITION BY seller_id ORDER BY delivered) AS next_delivered,
           count(*) FILTER (WHERE NOT breach) OVER (PARTITION BY seller_id ORDER BY delivered) AS passed
    FROM judged
)
SELECT seller_id, min(delivered) AS started, nullif(max(coalesce(next_delivered, TIMESTAMP '9999-01-01')), TIMESTAMP '9999-01-01') AS ended,
       sum(orders) AS orders, sum(late_orders) AS late_orders,
       max(CAST((20000 * n_late + n) // (2 * n) AS DECIMAL(38, 0)) * 0.01) AS peak_late_pct
FROM placed WHERE breach GROUP BY seller_id, passed
