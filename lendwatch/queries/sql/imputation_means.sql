-- uses: joined_applications
SELECT snapshot_date, column_name,
       count(value) AS n_present,
       count(*) - count(value) AS n_missing,
       avg(value) AS mean,
       coalesce(if(column_name IN ('age', 'credit_history_age_months', 'delay_from_due_date'),
                   trunc(mean), mean), 0) AS fill_value
FROM (
    SELECT snapshot_date, COLUMNS(* EXCLUDE (
        customer_id, snapshot_date, loan_types, occupation, payment_of_min_amount, credit_mix,
        payment_behaviour_spent, payment_behaviour_value
    ))::DOUBLE
    FROM joined_applications
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (snapshot_date)))
GROUP BY snapshot_date, column_name
