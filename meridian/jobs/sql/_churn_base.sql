WITH typed AS (
    SELECT *, TRY_CAST(age AS INTEGER) AS age_i, TRY_CAST(credit_score AS INTEGER) AS score_i FROM card_customers
), means AS (
    SELECT CAST(trunc(avg(age_i)) AS INTEGER) AS age_m, CAST(trunc(avg(score_i)) AS INTEGER) AS score_m FROM typed
), clean AS (
    SELECT customer_id, coalesce(age_i, age_m) AS age, coalesce(score_i, score_m) AS credit_score, gender, card_tier,
           income_range, join_date, is_churn
    FROM typed, means WHERE income_range IS NOT NULL
), txn AS (
    SELECT customer_id, sum(TRY_CAST(amount AS DOUBLE)) AS total_spent, count(transaction_id) AS txn_count
    FROM card_transactions GROUP BY customer_id
), contact AS (
    SELECT customer_id, avg(TRY_CAST(satisfaction_score AS DOUBLE)) AS avg_satisfaction,
           count(*) FILTER (WHERE reason = 'Complaint') AS complaint_count
    FROM service_contacts GROUP BY customer_id
), derived AS (
    SELECT c.customer_id, c.card_tier, c.gender,
           CAST(c.age AS FLOAT)::DOUBLE AS age, CAST(c.credit_score AS FLOAT)::DOUBLE AS credit_score,
           CAST(CASE WHEN len(string_split(replace(c.income_range, ',', ''), '-')) = 2
                     THEN (TRY_CAST(trim(string_split(replace(c.income_range, ',', ''), '-')[1]) AS DOUBLE)
                         + TRY_CAST(trim(string_split(replace(c.income_range, ',', ''), '-')[2]) AS DOUBLE)) / 2
                END AS FLOAT)::DOUBLE AS income_avg,
           CAST(date_diff('day', TRY_CAST(c.join_date AS DATE), current_date) AS FLOAT)::DOUBLE AS customer_tenure,
           CAST(coalesce(t.total_spent, 0) AS FLOAT)::DOUBLE AS total_spent,
           CAST(coalesce(t.txn_count, 0) AS FLOAT)::DOUBLE AS txn_count,
           CAST(coalesce(i.avg_satisfaction, 0) AS FLOAT)::DOUBLE AS avg_satisfaction,
           CAST(coalesce(i.complaint_count, 0) AS FLOAT)::DOUBLE AS complaint_count
    FROM clean c LEFT JOIN txn t USING (customer_id) LEFT JOIN contact i USING (customer_id)
), sd AS (
    SELECT stddev_samp(age) AS s_age, stddev_samp(credit_score) AS s_credit_score, stddev_samp(income_avg) AS s_income_avg,
           stddev_samp(customer_tenure) AS s_customer_tenure, stddev_samp(total_spent) AS s_total_spent,
           stddev_samp(txn_count) AS s_txn_count, stddev_samp(avg_satisfaction) AS s_avg_satisfaction,
           stddev_samp(complaint_count) AS s_complaint_count
    FROM derived
), features AS (
    SELECT customer_id,
           CASE card_tier WHEN 'Basic' THEN 0.0 WHEN 'Silver' THEN 1.0 WHEN 'Gold' THEN 2.0 WHEN 'Platinum' THEN 3.0 END
             AS card_tier_encoded,
           CASE WHEN gender = 'Female' THEN 1.0 ELSE 0.0 END AS gender_female,
           CASE WHEN gender = 'Male' THEN 1.0 ELSE 0.0 END AS gender_male,
           CASE WHEN gender = 'Other' THEN 1.0 ELSE 0.0 END AS gender_other,
           CASE WHEN coalesce(s_age, 0) = 0 THEN age * 0 ELSE age / s_age END AS scaled_age,
           CASE WHEN coalesce(s_credit_score, 0) = 0 THEN credit_score * 0 ELSE credit_score / s_credit_score END AS scaled_credit_score,
           CASE WHEN coalesce(s_income_avg, 0) = 0 THEN income_avg * 0 ELSE income_avg / s_income_avg END AS scaled_income_avg,
           CASE WHEN coalesce(s_customer_tenure, 0) = 0 THEN customer_tenure * 0 ELSE customer_tenure / s_customer_tenure END AS scaled_customer_tenure,
           CASE WHEN coalesce(s_total_spent, 0) = 0 THEN total_spent * 0 ELSE total_spent / s_total_spent END AS scaled_total_spent,
           CASE WHEN coalesce(s_txn_count, 0) = 0 THEN txn_count * 0 ELSE txn_count / s_txn_count END AS scaled_txn_count,
           CASE WHEN coalesce(s_avg_satisfaction, 0) = 0 THEN avg_satisfaction * 0 ELSE avg_satisfaction / s_avg_satisfaction END AS scaled_avg_satisfaction,
           CASE WHEN coalesce(s_complaint_count, 0) = 0 THEN complaint_count * 0 ELSE complaint_count / s_complaint_count END AS scaled_complaint_count
    FROM derived, sd
)
