SELECT EmploymentType, count(*) AS applications, count(*) FILTER (WHERE IsDefault = 1) AS defaults,
       count(*) FILTER (WHERE IsDefault = 1) / count(*) AS default_rate
FROM loan_applications GROUP BY EmploymentType
