-- uses: training_set
SELECT row_number() OVER (ORDER BY snapshot_date, customer_id, label_date, loan_id NULLS FIRST, label)
           AS row_position,
       customer_id, snapshot_date, label_date, loan_id, label,
       if(row_position * 5 <= count(*) OVER () * 4, 'train', 'test') AS split
FROM training_set
