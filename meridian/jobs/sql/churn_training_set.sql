SELECT CAST(c.is_churn AS INTEGER) AS is_churn, f.* EXCLUDE (customer_id)
FROM card_customers c LEFT JOIN features f USING (customer_id)
