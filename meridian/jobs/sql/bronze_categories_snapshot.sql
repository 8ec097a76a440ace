SELECT category_id, category_name, category_desc, 'de_nb_102' AS process_id, NULL::TIMESTAMP AS bronze_load_ts FROM product_categories
