-- uses: silver_attributes
WITH vocabulary AS (
    SELECT coalesce(list(word ORDER BY n DESC, word), []) AS words
    FROM (
        SELECT lower(occupation) AS word, count(*) AS n
        FROM silver_attributes
        WHERE occupation IS NOT NULL AND snapshot_date <= DATE '2024-07-01'
        GROUP BY ALL
    )
)
SELECT customer_id, snapshot_date, category,
       [coalesce(word = category, false)::INT FOR word IN words] AS one_hot
FROM (SELECT *, lower(occupation) AS category, (FROM vocabulary) AS words FROM silver_attributes)
