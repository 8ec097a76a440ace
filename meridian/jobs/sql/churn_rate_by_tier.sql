SELECT card_tier, count(*) AS customers, count(*) FILTER (WHERE is_churn = '1') AS churned,
       count(*) FILTER (WHERE is_churn = '1') / count(*) AS churn_rate
FROM card_customers GROUP BY card_tier
