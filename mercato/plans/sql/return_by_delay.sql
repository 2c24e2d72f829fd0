-- Share of persons who bought again within so many days of their first delivery, by its delay.
WITH bought AS (
    SELECT c.customer_unique_id AS person, o.* FROM shop_orders o JOIN customers c USING (customer_id) WHERE order_status = 'delivered'
), firsts AS (
    SELECT person, order_delivered_customer_date AS arrived, order_delivered_customer_date - order_estimated_delivery_date AS delay
    FROM bought WHERE order_delivered_customer_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person ORDER BY order_purchase_timestamp, order_id) = 1
), seen AS (
    SELECT CASE WHEN delay <= -INTERVAL 7 DAYS THEN '1. 7+ days early' WHEN delay <= INTERVAL 0 DAYS THEN '2. On time or early'
                WHEN delay <= INTERVAL 7 DAYS THEN '3. Up to 7 days late' ELSE '4. 7+ days late' END AS delivery_status,
           arrived, (SELECT min(order_purchase_timestamp) FROM bought b WHERE b.person = f.person AND b.order_purchase_timestamp > f.arrived) AS again
    FROM firsts f
), observed AS (
    SELECT delivery_status, again IS NOT NULL AS came,
           CAST((epoch_us(coalesce(again, last)) - epoch_us(arrived)) // 86400000000 AS INT) AS day
    FROM seen, (SELECT max(order_purchase_timestamp) AS last FROM shop_orders) WHERE arrived <= last
), days AS (
    SELECT delivery_status, day, count(*) FILTER (WHERE came) AS returned FROM observed GROUP BY ALL HAVING returned > 0
), risks AS (
    SELECT delivery_status, day, (SELECT count(*) FROM observed o WHERE o.delivery_status = d.delivery_status AND o.day >= d.day) AS at_risk, returned
    FROM days d
)
SELECT *, 100 * (1 - product(1 - returned / at_risk) OVER (PARTITION BY delivery_status ORDER BY day)) AS return_pct FROM risks
