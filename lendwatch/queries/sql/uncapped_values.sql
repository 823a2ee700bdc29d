-- One row per financial row and outlier-prone column.
-- uses: parsed_financials
SELECT snapshot_date, column_name, value
FROM parsed_financials
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    num_bank_accounts, num_credit_card, interest_rate, num_of_loan, num_of_delayed_payment
))
