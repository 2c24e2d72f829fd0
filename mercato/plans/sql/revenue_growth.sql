-- Monthly delivered revenue from 2017-01 to 2018-08 with previous month, growth and running total.
WITH m AS (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, SUM(i.price) AS revenue
  FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
  WHERE o.order_status = 'delivered'
    AND CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) BETWEEN DATE '2017-01-01' AND DATE '2018-08-01'
  GROUP BY 1
), l AS (
  SELECT month, revenue, LAG(revenue) OVER (ORDER BY month) AS prev,
         SUM(revenue) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
  FROM m
)
SELECT month, revenue, prev AS prev_month_revenue,
       CAST(SIGN(revenue - prev) * ((20000 * ABS(CAST((revenue - prev) * 100 AS HUGEINT)) + CAST(prev * 100 AS HUGEINT))
            // NULLIF(2 * CAST(prev * 100 AS HUGEINT), 0)) AS DECIMAL(38,0)) * 0.01 AS mom_growth_pct,
       running_total
FROM l ORDER BY month
