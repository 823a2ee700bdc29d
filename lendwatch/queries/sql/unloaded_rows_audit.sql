-- uses: feed_keys
SELECT feed,
       CASE WHEN coalesce(month_text, '') = '' THEN 'missing'
            WHEN parsed IS NULL OR strftime(parsed, '%Y-%m-%d') <> month_text THEN 'malformed'
            WHEN day(parsed) <> 1 THEN 'mid_month'
            WHEN parsed NOT BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' THEN 'outside_schedule'
            ELSE 'loaded' END AS status,
       count(*) AS n_rows,
       count(*) FILTER (coalesce(customer_id, '') = '') AS n_without_customer
FROM (SELECT *, try_cast(month_text AS DATE) AS parsed FROM feed_keys)
GROUP BY ALL
