-- uses: global_concept_counts
SELECT 'works' AS model, count(*) AS row_count FROM work_facts
UNION ALL SELECT 'globals', count(*) FROM global_concept_counts
