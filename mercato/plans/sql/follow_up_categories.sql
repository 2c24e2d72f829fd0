-- Pairs of categories that persons buy one order after the other.
WITH items AS (
    SELECT order_id, price, customer_unique_id AS person, order_purchase_timestamp AS bought,
           coalesce(product_category_name_english, product_category_name, 'Uncategorised') AS category
    FROM order_items JOIN shop_orders USING (order_id) JOIN customers USING (customer_id)
    JOIN products USING (product_id) LEFT JOIN product_category_translation USING (product_category_name)
    WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL
), orders AS (
    SELECT order_id, bought, lead(order_id) OVER w AS next_id, lead(bought) OVER w AS next_bought
    FROM (SELECT DISTINCT order_id, person, bought FROM items)
    WINDOW w AS (PARTITION BY person ORDER BY bought, order_id)
), baskets AS (
    SELECT order_id, category, count(*) AS n, sum(price) AS price FROM items GROUP BY order_id, category
), firsts AS (
    SELECT category, count(*) AS all_steps FROM baskets JOIN orders USING (order_id) WHERE next_id IS NOT NULL GROUP BY category
), pairs AS (
    SELECT a.category, b.category AS next_category, count(*) AS steps,
           CAST(sum(epoch_us(next_bought) - epoch_us(bought)) AS HUGEINT) AS us,
           CAST(sum(a.price * 100) AS HUGEINT) AS cents, CAST(sum(a.n) AS HUGEINT) AS n,
           CAST(sum(b.price * 100) AS HUGEINT) AS next_cents, CAST(sum(b.n) AS HUGEINT) AS next_n
    FROM orders o JOIN baskets a USING (order_id) JOIN baskets b ON b.order_id = o.next_id
    GROUP BY a.category, b.category
)
SELECT category, next_category, steps,
       CAST((20000 * steps + all_steps) // (2 * all_steps) AS DECIMAL(38, 0)) * 0.01 AS share_pct,
       CAST((2 * us + 864000000 * steps) // (2 * 864000000 * steps) AS DECIMAL(38, 0)) * 0.01 AS avg_days,
       CAST((2 * cents + n) // (2 * n) AS DECIMAL(38, 0)) * 0.01 AS avg_price,
       CAST((2 * next_cents + next_n) // (2 * next_n) AS DECIMAL(38, 0)) * 0.01 AS avg_next_price
FROM pairs JOIN firsts USING (category)
