-- uses: fact_upsert
WITH counts AS (
    SELECT institution_ror AS unit_id, concept_id, year AS period,
           count(DISTINCT work_id) FILTER (NOT merged) AS works_before,
           count(DISTINCT work_id) FILTER (merged) AS works_after,
           count(DISTINCT author_id) FILTER (NOT merged) AS authors_before,
           count(DISTINCT author_id) FILTER (merged) AS authors_after
    FROM (SELECT *, false AS merged FROM work_facts UNION ALL BY NAME SELECT *, true AS merged FROM fact_upsert)
    WHERE concept_level IN (2, 3) AND work_id IS NOT NULL AND institution_ror IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
)
SELECT unit_id, concept_id, period,
       CASE WHEN works_before = 0 THEN 'insert' WHEN works_after = 0 THEN 'delete' ELSE 'update' END AS change_type,
       works_before, works_after, authors_before, authors_after
FROM counts WHERE works_before <> works_after OR authors_before <> authors_after
