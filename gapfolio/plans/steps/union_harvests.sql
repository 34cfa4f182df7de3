SELECT * FROM work_facts UNION ALL BY NAME SELECT * FROM fact_updates
