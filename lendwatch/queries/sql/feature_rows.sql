-- The book's feature rows with their values as lists: as stored, and with 0 for missing ones.
SELECT customer_id, snapshot_date, stored,
       [if(value IS NULL OR isnan(value), 0, value) FOR value IN stored] AS features,
       (SELECT list(column_name)
        FROM (DESCRIBE SELECT * EXCLUDE (customer_id, snapshot_date) FROM book_features)) AS names
FROM (
    SELECT customer_id, snapshot_date,
           [*COLUMNS(* EXCLUDE (customer_id, snapshot_date))]::DOUBLE[] AS stored
    FROM book_features
)
