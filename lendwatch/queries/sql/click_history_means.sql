-- uses: clicks_before_loans
SELECT customer_id, count(*) AS n_pairs, avg(COLUMNS('^fe_\d+$')) AS 'avg_\0'
FROM clicks_before_loans
GROUP BY customer_id
