SELECT c.yyyy_mm, pd.category_name, CAST(sum(k.items_sold) AS DECIMAL(38,2)) AS items_sold,
       CAST(sum(k.sales_amount) AS DECIMAL(38,4)) AS sales_amount
FROM keyed k
JOIN (SELECT CAST(p.product_id AS VARCHAR) AS product_id, cat.category_name
      FROM products p
      JOIN product_subcategories s ON p.product_subcat_id = s.product_subcat_id
      JOIN product_categories cat ON s.category_id = cat.category_id) pd ON k.product_id = pd.product_id
JOIN calendar c ON k.date_id = c.date_id
GROUP BY 1, 2
