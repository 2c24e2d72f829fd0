-- Orders open at the end of each day, per customer state.
WITH days AS (
    SELECT CAST(d AS DATE) AS day, d + INTERVAL 1 DAY AS t FROM generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2018-08-31', INTERVAL 1 DAY) AS g(d)
), orders AS (
    SELECT customer_state AS state, order_purchase_timestamp AS bought, order_approved_at AS approved, order_delivered_carrier_date AS sent,
           order_delivered_customer_date AS arrived, order_estimated_delivery_date AS due
    FROM shop_orders JOIN customers USING (customer_id)
    WHERE order_status NOT IN ('canceled', 'unavailable') AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)
), open AS (
    SELECT day, state, coalesce(sent < t, FALSE) AS gone, coalesce(approved < t, FALSE) AS ok, coalesce(due < t, FALSE) AS overdue
    FROM days JOIN orders ON bought < t AND (arrived IS NULL OR arrived >= t)
)
SELECT day, state, count(*) AS open_orders,
       count(*) FILTER (WHERE NOT gone AND NOT ok) AS to_approve,
       count(*) FILTER (WHERE NOT gone AND ok) AS to_hand_over,
       count(*) FILTER (WHERE gone) AS to_deliver,
       count(*) FILTER (WHERE overdue) AS overdue
FROM open
GROUP BY day, state
