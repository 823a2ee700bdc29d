-- uses: feed_keys, run_months
SELECT snapshot_date,
       count(customer_id) FILTER (a > 0 AND f > 0) AS n_both,
       count(customer_id) FILTER (f = 0) AS n_attributes_only,
       count(customer_id) FILTER (a = 0) AS n_financials_only,
       count(customer_id) FILTER (a * f > 1) AS n_repeated,
       sum(if(customer_id IS NULL, 0, a * f * f))::BIGINT AS n_joined_rows,
       sum(if(customer_id IS NULL, a + f, 0))::BIGINT AS n_null_ids
FROM (
    SELECT snapshot_date, customer_id,
           count(*) FILTER (feed = 'customer_attributes') AS a,
           count(*) FILTER (feed = 'customer_financials') AS f
    FROM feed_keys JOIN run_months USING (month_text)
    GROUP BY ALL
)
WHERE a + f > 0
GROUP BY ALL
