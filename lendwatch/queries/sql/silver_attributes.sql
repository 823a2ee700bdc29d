-- uses: run_months
SELECT customer_id,
       CASE WHEN years BETWEEN 0 AND 120 THEN years::INT END AS age,
       nullif(occupation, '_______') AS occupation,
       run_months.snapshot_date
FROM (
    SELECT *, trunc(try_cast(regexp_extract(age, '[-+]?[0-9]*\.?[0-9]+') AS DOUBLE)) AS years
    FROM customer_attributes
) AS raw
JOIN run_months ON raw.snapshot_date = month_text
