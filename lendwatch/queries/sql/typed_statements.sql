-- The cleaned rows of both ledger exports, told apart by is_resent.
-- uses: run_months
WITH numbers AS (
    SELECT is_resent, loan_id, customer_id, run_months.snapshot_date,
           CASE WHEN regexp_full_match(loan_start_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(loan_start_date AS DATE) END AS loan_start_date,
           coalesce(try_cast(regexp_extract(COLUMNS([
               'tenure', 'installment_num', 'loan_amt', 'due_amt', 'paid_amt', 'overdue_amt', 'balance'
           ]), '^ *([-+]?([0-9]+\.?[0-9]*|\.[0-9]+)) *$', 1) AS DECIMAL(26, 8)), 0) AS '\0'
    FROM (
        SELECT false AS is_resent, * FROM loan_ledger
        UNION ALL BY NAME
        SELECT true AS is_resent, * FROM loan_ledger_resend
    ) AS raw
    JOIN run_months ON raw.snapshot_date = month_text
),
missed AS (
    SELECT *,
           (overdue_amt * 100000000)::HUGEINT AS owed,
           (due_amt * 100000000)::HUGEINT AS due,
           if(due = 0, 0, owed // due + (owed % due <> 0 AND sign(owed) = sign(due))::INT)::INT AS months
    FROM numbers
)
SELECT is_resent, loan_id, customer_id, loan_start_date,
       coalesce(try_cast(trunc(tenure) AS INT), 0) AS tenure,
       coalesce(try_cast(trunc(installment_num) AS INT), 0) AS installment_num,
       loan_amt::DOUBLE AS loan_amt, due_amt::DOUBLE AS due_amt, paid_amt::DOUBLE AS paid_amt,
       overdue_amt::DOUBLE AS overdue_amt, balance::DOUBLE AS balance,
       snapshot_date,
       coalesce(try_cast(trunc(installment_num) AS INT), 0) AS mob,
       months AS installments_missed,
       CASE WHEN months > 0 THEN (snapshot_date - to_months(months))::DATE END AS first_missed_date,
       if(overdue_amt > 0, snapshot_date - first_missed_date, 0)::INT AS dpd
FROM missed
