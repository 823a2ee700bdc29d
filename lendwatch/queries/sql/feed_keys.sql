-- The customer and date text of every raw row, with the name of its feed.
SELECT 'customer_attributes' AS feed, customer_id, snapshot_date AS month_text FROM customer_attributes
UNION ALL SELECT 'customer_financials', customer_id, snapshot_date FROM customer_financials
UNION ALL SELECT 'customer_clickstream', customer_id, snapshot_date FROM customer_clickstream
UNION ALL SELECT 'loan_ledger', customer_id, snapshot_date FROM loan_ledger
