SELECT role, avg(salary) AS avg_salary, min(salary) AS min_salary, max(salary) AS max_salary
FROM details GROUP BY role
