SELECT p.product_id, p.product_name, p.product_subcat_id, s.subcategory_name, s.category_id, c.category_name,
       c.category_desc, 'de_nb_102' AS process_id, NULL::TIMESTAMP AS gold_load_ts
FROM products p
JOIN product_subcategories s ON p.product_subcat_id = s.product_subcat_id
JOIN product_categories c ON s.category_id = c.category_id
