SELECT order_id, customer_id, strftime(order_timestamp, '%Y-%m-%d') AS date_id, order_timestamp,
       'de_nb_102' AS process_id, NULL::TIMESTAMP AS silver_load_ts
FROM orders
