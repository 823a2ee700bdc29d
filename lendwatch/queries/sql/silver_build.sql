-- Landing turns empty text into null, so empty text counts as null here.
-- uses: silver_attributes, silver_clickstream, silver_financials, loan_type_lists, silver_loan_ledger
WITH as_text AS (
    SELECT 'silver_attributes' AS table_name, customer_id, snapshot_date, [*COLUMNS(*)] AS cells
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_attributes)
    UNION ALL
    SELECT 'silver_clickstream', customer_id, snapshot_date, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_clickstream)
    UNION ALL
    SELECT 'silver_financials', customer_id, snapshot_date, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_financials)
    UNION ALL
    SELECT 'silver_loan_types', customer_id, snapshot_date::VARCHAR, [customer_id] FROM loan_type_lists
    UNION ALL
    SELECT 'silver_loan_ledger', customer_id, snapshot_date, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_loan_ledger)
)
SELECT table_name, snapshot_date::DATE AS snapshot_date,
       count(*) AS n_rows,
       count(DISTINCT nullif(customer_id, '')) AS n_customers,
       sum(len([cell FOR cell IN cells IF coalesce(cell, '') = '']))::BIGINT AS n_null_cells
FROM as_text
GROUP BY ALL
