WITH complete AS (
    SELECT * EXCLUDE (IsDefault) FROM loan_applications
    WHERE COLUMNS(* EXCLUDE (IsDefault)) IS NOT NULL
)
, idx_HasCoSigner AS (
    SELECT HasCoSigner, CAST(row_number() OVER (ORDER BY count(*) DESC, HasCoSigner) - 1 AS DOUBLE) AS HasCoSigner_idx
    FROM complete GROUP BY HasCoSigner
)
, idx_HasDependents AS (
    SELECT HasDependents, CAST(row_number() OVER (ORDER BY count(*) DESC, HasDependents) - 1 AS DOUBLE) AS HasDependents_idx
    FROM complete GROUP BY HasDependents
)
, idx_HasMortgage AS (
    SELECT HasMortgage, CAST(row_number() OVER (ORDER BY count(*) DESC, HasMortgage) - 1 AS DOUBLE) AS HasMortgage_idx
    FROM complete GROUP BY HasMortgage
)
, idx_MaritalStatus AS (
    SELECT MaritalStatus, CAST(row_number() OVER (ORDER BY count(*) DESC, MaritalStatus) - 1 AS DOUBLE) AS MaritalStatus_idx
    FROM complete GROUP BY MaritalStatus
)
, idx_EmploymentType AS (
    SELECT EmploymentType, CAST(row_number() OVER (ORDER BY count(*) DESC, EmploymentType) - 1 AS DOUBLE) AS EmploymentType_idx
    FROM complete GROUP BY EmploymentType
)
, idx_Education AS (
    SELECT Education, CAST(row_number() OVER (ORDER BY count(*) DESC, Education) - 1 AS DOUBLE) AS Education_idx
    FROM complete GROUP BY Education
)
SELECT LoanID, Age, Income, LoanAmount, CreditScore, MonthsEmployed, NumCreditLines, InterestRate, LoanTerm, DTIRatio,
       HasCoSigner_idx, HasDependents_idx, HasMortgage_idx, MaritalStatus_idx, EmploymentType_idx, Education_idx
FROM complete
JOIN idx_HasCoSigner USING (HasCoSigner)
JOIN idx_HasDependents USING (HasDependents)
JOIN idx_HasMortgage USING (HasMortgage)
JOIN idx_MaritalStatus USING (MaritalStatus)
JOIN idx_EmploymentType USING (EmploymentType)
JOIN idx_Education USING (Education)
