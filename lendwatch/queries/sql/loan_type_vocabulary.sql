-- uses: silver_loan_types
SELECT loan_type,
       sum(n_loans)::BIGINT AS n_mentions,
       count(*) AS n_rows,
       count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT snapshot_date)::INT AS n_months,
       min(snapshot_date) AS first_month,
       max(snapshot_date) AS last_month
FROM silver_loan_types
WHERE loan_type IS NOT NULL
GROUP BY ALL
