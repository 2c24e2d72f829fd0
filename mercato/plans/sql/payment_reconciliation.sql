-- Orders whose payments, exact repeats counted once, differ from the price and freight of their items.
WITH due AS (SELECT order_id, sum(price + freight_value) AS due FROM order_items GROUP BY order_id),
paid AS (SELECT order_id, sum(payment_value) AS paid, count(*) AS payment_rows FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id)
SELECT order_id, coalesce(due, 0) AS due, coalesce(paid, 0) AS paid, coalesce(paid, 0) - coalesce(due, 0) AS difference,
       coalesce(payment_rows, 0) AS payment_rows, order_id IN (SELECT order_id FROM shop_orders) AS has_order
FROM due FULL JOIN paid USING (order_id)
WHERE coalesce(due, 0) <> coalesce(paid, 0)
