-- uses: work_docs = fetched_documents, roster_authorships = fetched_authorships, fact_rows_of_all_years, harvest_resume_plan
SELECT * EXCLUDE (record_id, in_scope) FROM fact_rows_of_all_years
WHERE author_id IN (SELECT author_id FROM harvest_resume_plan WHERE state = 'complete')
