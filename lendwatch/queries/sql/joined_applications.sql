-- The rows of the feature store before imputation and encoding.
-- uses: silver_attributes, silver_financials, loan_type_lists
SELECT * EXCLUDE (credit_history_age_year, credit_history_age_month),
       try_cast(credit_history_age_year::BIGINT * 12 + credit_history_age_month AS INT)
           AS credit_history_age_months
FROM silver_attributes
JOIN silver_financials USING (customer_id, snapshot_date)
JOIN loan_type_lists USING (customer_id, snapshot_date)
