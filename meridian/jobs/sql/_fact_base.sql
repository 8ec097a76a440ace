, fact AS (
    SELECT CAST(strftime(order_timestamp, '%Y%m%d') AS INTEGER) AS date_id, customer_id, product_id,
           time_bucket(INTERVAL '5 minutes', order_timestamp) AS window_start,
           time_bucket(INTERVAL '5 minutes', order_timestamp) + INTERVAL '5 minutes' AS window_end,
           CAST(sum(qty) AS DECIMAL(38,2)) AS items_sold,
           CAST(sum(line_total) AS DECIMAL(38,4)) AS sales_amount
    FROM priced
    WHERE order_timestamp IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
), keyed AS (
    SELECT sha256(concat_ws('_', date_id::VARCHAR, strftime(window_start, '%Y-%m-%d %H:%M:%S'),
                  strftime(window_end, '%Y-%m-%d %H:%M:%S'), customer_id, product_id)) AS surrogate_key,
           customer_id, date_id, window_start, window_end, product_id, items_sold, sales_amount,
           'de_nb_102' AS process_id, NULL::TIMESTAMP AS gold_load_ts
    FROM fact
), totals AS (
    SELECT customer_id, strftime(order_timestamp, '%Y-%m-%d') AS date_id, product_id,
           CAST(sum(qty) AS DECIMAL(38,2)) AS total_quantity, CAST(sum(line_total) AS DECIMAL(38,4)) AS total_price
    FROM priced GROUP BY ALL
), calendar AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, strftime(d, '%Y-%m') AS yyyy_mm,
           CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
    FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
)
