, dated AS (
    SELECT order_id, customer_id, date_trunc('month', order_timestamp)::DATE AS month
    FROM orders WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
), firsts AS (SELECT customer_id, min(month) AS cohort FROM dated GROUP BY 1)
, sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY 1)
, spent AS (SELECT order_id, sum(line_total) AS amount FROM priced GROUP BY 1)
SELECT strftime(f.cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', f.cohort, d.month) AS INTEGER) AS months_since, z.cohort_size,
       count(DISTINCT d.customer_id) AS active_customers, count(DISTINCT d.customer_id) / z.cohort_size AS retention,
       CAST(sum(s.amount) AS DECIMAL(38,4)) AS sales_amount
FROM dated d JOIN firsts f USING (customer_id) JOIN sizes z ON f.cohort = z.cohort LEFT JOIN spent s ON d.order_id = s.order_id
GROUP BY f.cohort, d.month, z.cohort_size
