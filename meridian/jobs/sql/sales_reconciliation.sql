SELECT coalesce(s.date_id, f.date_id) AS date_id, s.silver_items, s.silver_amount, f.fact_items, f.fact_amount,
       CAST(s.silver_items - f.fact_items AS DECIMAL(38,2)) AS items_diff,
       CAST(s.silver_amount - f.fact_amount AS DECIMAL(38,4)) AS amount_diff
FROM (SELECT CAST(replace(date_id, '-', '') AS INTEGER) AS date_id,
             CAST(sum(total_quantity) AS DECIMAL(38,2)) AS silver_items,
             CAST(sum(total_price) AS DECIMAL(38,4)) AS silver_amount
      FROM totals WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND date_id IS NOT NULL
      GROUP BY 1) s
FULL OUTER JOIN (SELECT date_id, CAST(sum(items_sold) AS DECIMAL(38,2)) AS fact_items,
                        CAST(sum(sales_amount) AS DECIMAL(38,4)) AS fact_amount
                 FROM keyed GROUP BY 1) f
ON s.date_id = f.date_id
