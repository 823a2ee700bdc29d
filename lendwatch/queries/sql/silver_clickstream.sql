-- uses: run_months
SELECT customer_id,
       run_months.snapshot_date,
       try_cast(trunc(try_cast(
           regexp_extract(COLUMNS('^fe_\d+$'), '^ *([-+]?([0-9]+\.?[0-9]*|\.[0-9]+)) *$', 1) AS DOUBLE
       )) AS INT) AS '\0'
FROM customer_clickstream AS raw
JOIN run_months ON raw.snapshot_date = month_text
