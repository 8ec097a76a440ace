SELECT product_id, product_name, product_subcat_id, 'de_nb_102' AS process_id, NULL::TIMESTAMP AS bronze_load_ts FROM products
