-- uses: loan_type_lists
SELECT customer_id, snapshot_date, loan_type, count(loan_type)::INT AS n_loans
FROM (
    SELECT *, row_number() OVER () AS list_number,
           unnest(if(len(loan_types) = 0, [NULL], loan_types)) AS loan_type
    FROM loan_type_lists
)
GROUP BY list_number, customer_id, snapshot_date, loan_type
