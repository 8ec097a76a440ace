SELECT customer_id, customer_name, customer_email, 'de_nb_102' AS process_id, NULL::TIMESTAMP AS bronze_load_ts FROM shop_customers
