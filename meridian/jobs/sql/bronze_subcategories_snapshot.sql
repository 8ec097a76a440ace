SELECT product_subcat_id, subcategory_name, category_id, 'de_nb_102' AS process_id, NULL::TIMESTAMP AS bronze_load_ts FROM product_subcategories
