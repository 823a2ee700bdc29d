-- uses: observed_cells
SELECT upper(feature[12]) || feature[13:] AS category,
       count(*) FILTER (value = 1) AS n_customers,
       avg(label) FILTER (value = 1) AS default_rate,
       avg(label) AS overall_rate,
       default_rate < overall_rate AS below_overall
FROM observed_cells
WHERE starts_with(feature, 'credit_mix_')
GROUP BY feature
HAVING n_customers > 0
