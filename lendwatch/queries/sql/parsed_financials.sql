-- The financial feed with its numbers read and checked, before outliers are capped.
-- uses: run_months
WITH numbers AS (
    SELECT customer_id, run_months.snapshot_date,
           try_cast(regexp_extract(COLUMNS([
               'annual_income', 'monthly_inhand_salary', 'changed_credit_limit',
               'num_credit_inquiries', 'outstanding_debt', 'credit_utilization_ratio',
               'total_emi_per_month', 'amount_invested_monthly', 'monthly_balance'
           ]), '[-+]?[0-9]*\.?[0-9]+') AS DOUBLE),
           try_cast(trunc(try_cast(regexp_extract(COLUMNS([
               'num_bank_accounts', 'num_credit_card', 'interest_rate', 'num_of_loan',
               'delay_from_due_date', 'num_of_delayed_payment'
           ]), '[-+]?[0-9]*\.?[0-9]+') AS DOUBLE)) AS INT),
           try_cast(regexp_extract(credit_history_age, '([0-9]+)\s+Year', 1) AS INT)
               AS credit_history_age_year,
           try_cast(regexp_extract(credit_history_age, '([0-9]+)\s+Month', 1) AS INT)
               AS credit_history_age_month,
           nullif(regexp_extract(payment_behaviour, '(Low|High)_spent_(Small|Medium|Large)_value', 1), '')
               AS payment_behaviour_spent,
           nullif(regexp_extract(payment_behaviour, '(Low|High)_spent_(Small|Medium|Large)_value', 2), '')
               AS payment_behaviour_value,
           nullif(credit_mix, '_') AS credit_mix,
           payment_of_min_amount
    FROM customer_financials AS raw
    JOIN run_months ON raw.snapshot_date = month_text
)
SELECT * REPLACE (
    CASE WHEN num_of_loan >= 0 THEN num_of_loan END AS num_of_loan,
    CASE WHEN delay_from_due_date >= 0 THEN delay_from_due_date END AS delay_from_due_date,
    CASE WHEN num_of_delayed_payment >= 0 THEN num_of_delayed_payment END AS num_of_delayed_payment
)
FROM numbers
