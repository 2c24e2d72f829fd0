-- Persons by month of their first delivered purchase, and how many of them buy in each later month.
WITH active AS (
    SELECT DISTINCT customer_unique_id AS person, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
    FROM shop_orders JOIN customers USING (customer_id) WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL
), cohorts AS (
    SELECT person, min(month) AS cohort_month FROM active GROUP BY person
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS month_offset, cohort_size, count(*) AS active_persons,
       CAST((20000 * count(*) + cohort_size) // (2 * cohort_size) AS DECIMAL(38, 0)) * 0.01 AS retention_pct
FROM active JOIN cohorts USING (person) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
