, spent AS (SELECT order_id, sum(line_total) AS amount FROM priced GROUP BY 1)
, customers AS (
    SELECT customer_id, max(order_timestamp)::DATE AS last_order_date, count(*) AS order_count,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(38,4)) AS sales_amount
    FROM orders LEFT JOIN spent USING (order_id) WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL GROUP BY 1
), days AS (SELECT *, CAST(max(last_order_date) OVER () - last_order_date AS INTEGER) AS days_since_order, count(*) OVER () AS n FROM customers)
SELECT customer_id, last_order_date, days_since_order, order_count, sales_amount,
       CAST(1 + 5 * (rank() OVER (ORDER BY days_since_order DESC) - 1) // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY sales_amount) - 1) // n AS INTEGER) AS monetary_score
FROM days
