-- Share of delivered revenue of the top tenth of sellers versus the rest.
WITH s AS (
  SELECT i.seller_id, SUM(i.price) AS revenue
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  WHERE o.order_status = 'delivered' GROUP BY i.seller_id
), d AS (
  SELECT revenue, NTILE(10) OVER (ORDER BY revenue DESC, seller_id) AS decile FROM s
), g AS (
  SELECT CASE WHEN decile = 1 THEN 'Top 10%' ELSE 'Bottom 90%' END AS seller_group,
         COUNT(*) AS seller_count, SUM(revenue) AS group_revenue
  FROM d GROUP BY 1
)
SELECT seller_group, seller_count, group_revenue,
       CAST((20000 * CAST(group_revenue * 100 AS HUGEINT) + CAST(SUM(group_revenue) OVER () * 100 AS HUGEINT))
            // (2 * CAST(SUM(group_revenue) OVER () * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS revenue_pct
FROM g ORDER BY revenue_pct DESC, seller_group
