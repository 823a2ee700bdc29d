-- uses: joined_applications
SELECT snapshot_date, column_name, category,
       count(*) AS n_rows,
       (row_number() OVER (
           PARTITION BY snapshot_date, column_name ORDER BY category IS NULL, count(*) DESC, category
       ) - 1)::INT AS category_index,
       column_name || '_' || lower(category) AS indicator
FROM joined_applications
UNPIVOT INCLUDE NULLS (category FOR column_name IN (
    occupation, payment_of_min_amount, credit_mix, payment_behaviour_spent, payment_behaviour_value
))
GROUP BY snapshot_date, column_name, category
