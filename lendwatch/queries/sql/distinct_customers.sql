-- The exact figures that the sketches estimate.
-- uses: feed_keys, run_months
WITH dated AS (SELECT feed, customer_id, snapshot_date FROM feed_keys JOIN run_months USING (month_text))
SELECT feed, snapshot_date,
       count(*) AS n_rows,
       count(DISTINCT customer_id) AS n_customers,
       (SELECT count(DISTINCT customer_id) FROM dated AS earlier
        WHERE earlier.feed = dated.feed AND earlier.snapshot_date <= dated.snapshot_date)
           AS n_customers_to_date
FROM dated
GROUP BY feed, snapshot_date
