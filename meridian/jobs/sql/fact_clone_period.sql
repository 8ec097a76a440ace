SELECT surrogate_key, customer_id, CAST(date_id AS VARCHAR) AS date_id, window_start, window_end, product_id,
       items_sold, sales_amount, process_id, gold_load_ts FROM keyed
UNION ALL
SELECT surrogate_key, customer_id,
       CASE WHEN CAST(date_id AS VARCHAR) LIKE '202411%' THEN '202501' ELSE '202502' END || substr(CAST(date_id AS VARCHAR), 7, 2),
       window_start, window_end, product_id, items_sold, sales_amount, process_id, gold_load_ts
FROM keyed WHERE CAST(date_id AS VARCHAR) LIKE '202411%' OR CAST(date_id AS VARCHAR) LIKE '202412%'
