-- Whatever is neither missing in the feed nor present in silver was rejected.
-- uses: run_months, silver_attributes, silver_financials, silver_clickstream
WITH raw_cells AS (
    SELECT 'customer_attributes' AS feed, snapshot_date AS month_text, column_name, value
    FROM customer_attributes UNPIVOT INCLUDE NULLS (value FOR column_name IN (age, occupation))
    UNION ALL
    SELECT 'customer_financials', snapshot_date, column_name, value
    FROM customer_financials UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (
        customer_id, snapshot_date, type_of_loan, credit_history_age, payment_of_min_amount,
        payment_behaviour
    )))
    UNION ALL
    SELECT 'customer_clickstream', snapshot_date, column_name, value
    FROM customer_clickstream
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (customer_id, snapshot_date)))
),
arrived AS (
    SELECT feed, snapshot_date, column_name, count(*) AS n_rows,
           count(*) FILTER (coalesce(value, '') = '') AS n_missing
    FROM raw_cells JOIN run_months USING (month_text)
    GROUP BY ALL
),
kept AS (
    FROM (
        SELECT snapshot_date, count(COLUMNS(* EXCLUDE (snapshot_date)))
        FROM (
            SELECT * REPLACE (nullif(occupation, '') AS occupation) FROM silver_attributes
            UNION ALL BY NAME
            SELECT * REPLACE (nullif(credit_mix, '') AS credit_mix) FROM silver_financials
            UNION ALL BY NAME FROM silver_clickstream
        )
        GROUP BY snapshot_date
    ) UNPIVOT (n_kept FOR column_name IN (* EXCLUDE (snapshot_date)))
)
SELECT feed, snapshot_date, column_name, n_missing, n_rows - n_missing - n_kept AS n_rejected, n_kept
FROM arrived JOIN kept USING (snapshot_date, column_name)
