SELECT CAST(sum(items_sold) AS DECIMAL(38,2)) AS total_items, CAST(sum(sales_amount) AS DECIMAL(38,4)) AS total_sales,
       count(*) AS fact_rows, CAST(sum(sales_amount) AS DOUBLE) / count(sales_amount) AS avg_sales
FROM keyed
