, days AS (
    SELECT date_diff('day', least(DATE '2024-01-01', min(order_timestamp)::DATE), greatest(DATE '2025-12-31', max(order_timestamp)::DATE)) + 1 AS n FROM orders
), counts AS (
    SELECT unnest(['bronze', 'silver', 'gold']) AS layer, unnest(['customers', 'customers', 'customer_dim']) AS table_name, count(*) AS n FROM shop_customers
    UNION ALL SELECT unnest(['bronze', 'silver']), 'product', count(*) FROM products
    UNION ALL SELECT unnest(['bronze', 'silver']), 'product_subcategory', count(*) FROM product_subcategories
    UNION ALL SELECT unnest(['bronze', 'silver']), 'product_category', count(*) FROM product_categories
    UNION ALL SELECT 'bronze', 'orders', count(DISTINCT path) FROM order_files
    UNION ALL SELECT 'silver', 'orders', count(*) FROM orders
    UNION ALL SELECT 'silver', 'order_items', count(*) FROM priced
    UNION ALL SELECT unnest(['silver', 'gold']), unnest(['dates', 'date_dim']), n FROM days
    UNION ALL SELECT 'gold', 'product_dim', count(*) FROM products p
        JOIN product_subcategories s ON p.product_subcat_id = s.product_subcat_id JOIN product_categories c ON s.category_id = c.category_id
    UNION ALL SELECT 'gold', 'daily_sales_fact', count(*) FROM keyed
)
SELECT layer, table_name, n AS row_count, 'de_nb_102' AS process_id, NULL::TIMESTAMP AS last_load_ts, 'UTC' AS time_zone FROM counts
