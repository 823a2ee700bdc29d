-- Each financial row's loans as a sorted list.
-- uses: run_months
SELECT customer_id, run_months.snapshot_date,
       list_sort([
           lower(replace(piece, ' ', '_'))
           FOR piece IN [
               regexp_replace(padded, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
               FOR padded IN string_split(replace(coalesce(type_of_loan, ''), ' and ', ','), ',')
           ]
           IF piece <> ''
       ]) AS loan_types
FROM customer_financials AS raw
JOIN run_months ON raw.snapshot_date = month_text
