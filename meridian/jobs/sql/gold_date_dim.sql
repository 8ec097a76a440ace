, span AS (
    SELECT least(DATE '2024-01-01', min(order_timestamp)::DATE) AS first, greatest(DATE '2025-12-31', max(order_timestamp)::DATE) AS last
    FROM orders
)
SELECT d::DATE AS date, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, dayofweek(d) + 1 AS day_of_week,
       strftime(d, '%m') AS month, year(d) AS year, strftime(d, '%Y-%m') AS yyyy_mm, quarter(d) AS quarter,
       CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend, 'de_nb_102' AS process_id,
       NULL::TIMESTAMP AS silver_load_ts, NULL::TIMESTAMP AS gold_load_ts
FROM span, unnest(generate_series(first::TIMESTAMP, last::TIMESTAMP, INTERVAL 1 DAY)) t(d)
