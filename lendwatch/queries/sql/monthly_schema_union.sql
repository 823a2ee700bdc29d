-- uses: loan_type_lists, silver_loan_types
WITH months AS (SELECT snapshot_date, count(*) AS n_rows FROM loan_type_lists GROUP BY ALL),
held AS (
    SELECT snapshot_date, loan_type, count(*) AS holders, sum(n_loans) AS loans
    FROM silver_loan_types
    WHERE loan_type IS NOT NULL
    GROUP BY ALL
)
SELECT loan_type,
       ((SELECT count(*) FROM loan_type_lists) - sum(n_rows))::BIGINT AS n_null,
       sum(n_rows - holders)::BIGINT AS n_zero,
       sum(holders)::BIGINT AS n_positive,
       sum(loans)::BIGINT AS total
FROM held JOIN months USING (snapshot_date)
GROUP BY loan_type
