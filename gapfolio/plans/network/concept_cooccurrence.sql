-- uses: work_topics
WITH topics AS (SELECT *, count(*) OVER (PARTITION BY concept_id) AS works FROM work_topics)
SELECT *, works_both / (works_a + works_b - works_both) AS jaccard,
       works_both * (SELECT count(DISTINCT work_id) FROM work_topics) / (works_a * works_b) AS lift
FROM (
    SELECT a.concept_id AS concept_a, b.concept_id AS concept_b, count(*) AS works_both, a.works AS works_a,
           b.works AS works_b
    FROM topics a JOIN topics b USING (work_id) WHERE a.concept_id < b.concept_id GROUP BY ALL
)
