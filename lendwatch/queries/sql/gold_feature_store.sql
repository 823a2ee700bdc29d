-- uses: joined_applications, imputation_means, clicks_before_loans
WITH fills AS (
    SELECT snapshot_date, map(list(column_name), list(fill_value)) AS fill
    FROM imputation_means
    GROUP BY ALL
),
history AS (
    SELECT customer_id, snapshot_date, avg(COLUMNS('^fe_\d+$')) AS 'avg_\0'
    FROM (SELECT DISTINCT customer_id, snapshot_date FROM joined_applications)
    JOIN clicks_before_loans USING (customer_id)
    WHERE start_month <= snapshot_date
    GROUP BY customer_id, snapshot_date
)
SELECT customer_id, snapshot_date,
       coalesce(age, fill['age'])::INT AS age,
       coalesce(annual_income, fill['annual_income']) AS annual_income,
       coalesce(monthly_inhand_salary, fill['monthly_inhand_salary']) AS monthly_inhand_salary,
       coalesce(num_bank_accounts, fill['num_bank_accounts']) AS num_bank_accounts,
       coalesce(num_credit_card, fill['num_credit_card']) AS num_credit_card,
       coalesce(interest_rate, fill['interest_rate']) AS interest_rate,
       coalesce(num_of_loan, fill['num_of_loan']) AS num_of_loan,
       coalesce(delay_from_due_date, fill['delay_from_due_date'])::INT AS delay_from_due_date,
       coalesce(num_of_delayed_payment, fill['num_of_delayed_payment']) AS num_of_delayed_payment,
       coalesce(changed_credit_limit, fill['changed_credit_limit']) AS changed_credit_limit,
       coalesce(num_credit_inquiries, fill['num_credit_inquiries']) AS num_credit_inquiries,
       coalesce(outstanding_debt, fill['outstanding_debt']) AS outstanding_debt,
       coalesce(credit_utilization_ratio, fill['credit_utilization_ratio']) AS credit_utilization_ratio,
       coalesce(total_emi_per_month, fill['total_emi_per_month']) AS total_emi_per_month,
       coalesce(amount_invested_monthly, fill['amount_invested_monthly']) AS amount_invested_monthly,
       coalesce(monthly_balance, fill['monthly_balance']) AS monthly_balance,
       coalesce(credit_history_age_months, fill['credit_history_age_months'])::INT AS credit_history_age_months,
       loan_types,
       list_sort([name FOR name IN [
           'occupation_' || lower(occupation),
           'payment_of_min_amount_' || lower(payment_of_min_amount),
           'credit_mix_' || lower(credit_mix),
           'payment_behaviour_spent_' || lower(payment_behaviour_spent),
           'payment_behaviour_value_' || lower(payment_behaviour_value)
       ] IF name IS NOT NULL]) AS indicators,
       history.* EXCLUDE (customer_id, snapshot_date)
FROM joined_applications
JOIN fills USING (snapshot_date)
LEFT JOIN history USING (customer_id, snapshot_date)
