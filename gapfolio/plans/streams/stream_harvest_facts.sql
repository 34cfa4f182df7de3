-- uses: fact_rows_of_all_years
SELECT * EXCLUDE (in_scope) FROM fact_rows_of_all_years WHERE in_scope
