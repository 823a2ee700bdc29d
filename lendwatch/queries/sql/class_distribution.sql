-- uses: first_label_per_customer
SELECT label, if(label = 1, 'Default', 'No Default') AS class_name,
       count(*) AS n_customers, count(*) / sum(count(*)) OVER () AS share
FROM first_label_per_customer SEMI JOIN book_features USING (customer_id)
GROUP BY label
