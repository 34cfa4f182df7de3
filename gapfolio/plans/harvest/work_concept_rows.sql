-- uses: fact_rows_of_all_years
SELECT * EXCLUDE (record_id, in_scope) FROM fact_rows_of_all_years WHERE in_scope
