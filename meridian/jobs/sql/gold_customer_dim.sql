SELECT customer_id, customer_name AS name, customer_email AS email, 'de_nb_102' AS process_id,
       NULL::TIMESTAMP AS gold_load_ts
FROM shop_customers
