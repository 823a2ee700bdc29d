-- uses: parsed_financials, outlier_caps
WITH caps AS (
    SELECT snapshot_date, map(list(column_name), list(cap)) AS cap FROM outlier_caps GROUP BY ALL
)
SELECT customer_id, snapshot_date, annual_income, monthly_inhand_salary,
       if(num_bank_accounts > cap['num_bank_accounts'], cap['num_bank_accounts'], num_bank_accounts)
           AS num_bank_accounts,
       if(num_credit_card > cap['num_credit_card'], cap['num_credit_card'], num_credit_card)
           AS num_credit_card,
       if(interest_rate > cap['interest_rate'], cap['interest_rate'], interest_rate) AS interest_rate,
       if(num_of_loan > cap['num_of_loan'], cap['num_of_loan'], num_of_loan) AS num_of_loan,
       delay_from_due_date,
       if(num_of_delayed_payment > cap['num_of_delayed_payment'], cap['num_of_delayed_payment'],
          num_of_delayed_payment) AS num_of_delayed_payment,
       changed_credit_limit, num_credit_inquiries, outstanding_debt, credit_utilization_ratio,
       total_emi_per_month, amount_invested_monthly, monthly_balance,
       credit_history_age_year, credit_history_age_month,
       payment_behaviour_spent, payment_behaviour_value, credit_mix, payment_of_min_amount
FROM parsed_financials JOIN caps USING (snapshot_date)
