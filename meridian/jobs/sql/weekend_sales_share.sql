SELECT c.yyyy_mm,
       CAST(coalesce(sum(CASE WHEN c.is_weekend = 1 THEN k.sales_amount END), 0) AS DECIMAL(38,4)) AS weekend_sales,
       CAST(sum(k.sales_amount) AS DECIMAL(38,4)) AS total_sales,
       CASE WHEN sum(k.sales_amount) <> 0
            THEN CAST(sum(CASE WHEN c.is_weekend = 1 THEN k.sales_amount END) AS DOUBLE) / CAST(sum(k.sales_amount) AS DOUBLE) END AS weekend_share
FROM keyed k JOIN calendar c ON k.date_id = c.date_id
GROUP BY 1
