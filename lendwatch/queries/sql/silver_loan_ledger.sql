-- uses: typed_statements
SELECT * EXCLUDE (is_resent) FROM typed_statements WHERE NOT is_resent
