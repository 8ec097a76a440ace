WITH emp AS (
    SELECT employee_id, name, TRY_CAST(age AS INTEGER) AS age, TRY_CAST(salary AS DOUBLE) AS salary, department,
           CASE WHEN regexp_full_match(join_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(join_date AS DATE) END AS join_date,
           branch, gender
    FROM employees
), hist AS (
    SELECT employee_id, role,
           CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(start_date AS DATE) END AS start_date,
           CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(end_date AS DATE) END AS end_date
    FROM job_history
), paid AS (
    SELECT e.*, h.role, h.start_date, h.end_date FROM emp e JOIN hist h USING (employee_id) WHERE e.salary > 50000
), newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY start_date DESC NULLS LAST,
                                     end_date DESC NULLS LAST, role ASC NULLS LAST) AS rn
        FROM paid) WHERE rn = 1 AND role IS NOT NULL
), details AS (
    SELECT employee_id, name, coalesce(age, 0) AS age, salary, department, join_date,
           CASE WHEN gender = 'M' THEN 'Male' WHEN gender = 'F' THEN 'Female' ELSE 'Other' END AS gender,
           role, start_date, end_date,
           CAST(floor(date_diff('day', join_date, current_date) / 365.0) AS BIGINT) AS years_in_service
    FROM newest
)
