SELECT employee_id, role, start_date, end_date FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY start_date DESC NULLS LAST,
                                 end_date DESC NULLS LAST, role ASC NULLS LAST) AS rn
    FROM hist) WHERE rn = 1
