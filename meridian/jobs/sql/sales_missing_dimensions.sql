, dim AS (
    SELECT 'customer' AS dimension, CAST(customer_id AS VARCHAR) AS id FROM shop_customers
    UNION ALL
    SELECT 'product', CAST(product_id AS VARCHAR) FROM products p
    JOIN product_subcategories s ON p.product_subcat_id = s.product_subcat_id JOIN product_categories c ON s.category_id = c.category_id
), sold AS (
    SELECT 'customer' AS dimension, customer_id AS missing_id, items_sold, sales_amount FROM keyed
    UNION ALL
    SELECT 'product', product_id, items_sold, sales_amount FROM keyed
)
SELECT dimension, missing_id,
       CASE WHEN dimension = 'product' AND missing_id IN (SELECT CAST(product_id AS VARCHAR) FROM products) THEN 'no_category' ELSE 'unknown' END AS reason,
       count(*) AS fact_rows, CAST(sum(items_sold) AS DECIMAL(38,2)) AS items_sold, CAST(sum(sales_amount) AS DECIMAL(38,4)) AS sales_amount
FROM sold s WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.dimension = s.dimension AND d.id = s.missing_id)
GROUP BY 1, 2
