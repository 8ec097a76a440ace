SELECT CAST(row_number() OVER (ORDER BY sales DESC NULLS LAST, customer_id) AS INTEGER) AS rank, customer_id, sales, items
FROM (SELECT customer_id, CAST(sum(sales_amount) AS DECIMAL(38,4)) AS sales,
             CAST(sum(items_sold) AS DECIMAL(38,2)) AS items
      FROM keyed GROUP BY 1)
ORDER BY rank LIMIT 10
