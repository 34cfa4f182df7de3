-- uses: work_topics
WITH RECURSIVE total AS (
    SELECT count(DISTINCT work_id) FROM work_topics
), sets AS (
    SELECT work_id, concept_id AS concept_set, concept_id AS last_id, 1 AS set_size FROM work_topics
    UNION ALL
    SELECT work_id, concept_set || '|' || concept_id, concept_id, set_size + 1
    FROM sets JOIN work_topics USING (work_id) WHERE concept_id > last_id
    QUALIFY count(*) OVER (PARTITION BY concept_set, concept_id) >= greatest(5, (FROM total) / 1000)
)
SELECT concept_set, set_size, count(*) AS works, count(*) / (FROM total) AS support
FROM sets WHERE set_size > 1 GROUP BY concept_set, set_size
