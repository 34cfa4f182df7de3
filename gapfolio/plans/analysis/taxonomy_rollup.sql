WITH RECURSIVE covers AS (
    SELECT id AS node_id, id AS concept_id FROM taxonomy_nodes WHERE id IS NOT NULL
    UNION
    SELECT node_id, id FROM covers
    JOIN (SELECT id, unnest(parents) AS parent FROM taxonomy_nodes) ON parent = concept_id
)
SELECT institution_ror AS unit_id, node_id, year AS period, count(DISTINCT work_id) AS works,
       count(DISTINCT author_id) AS authors, count(DISTINCT work_id) FILTER (concept_id = node_id) AS direct_works
FROM work_facts JOIN covers USING (concept_id)
WHERE institution_ror IS NOT NULL AND work_id IS NOT NULL AND year IS NOT NULL GROUP BY ALL
