-- The months that are run, as dates and as the text by which the feeds name them.
SELECT month::DATE AS snapshot_date, strftime(month, '%Y-%m-%d') AS month_text
FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS months(month)
