-- uses: placed_works
WITH vectors AS (
    SELECT *, sqrt(sum(works * works) OVER (PARTITION BY unit_id)) AS norm
    FROM (SELECT unit_id, concept_id, count(DISTINCT work_id) AS works FROM placed_works GROUP BY ALL)
)
SELECT unit_id, peer_id,
       row_number() OVER (PARTITION BY unit_id ORDER BY round(similarity, 9) DESC, peer_id)::INT AS peer_rank,
       similarity, shared_concepts
FROM (
    SELECT a.unit_id, b.unit_id AS peer_id, sum(a.works * b.works) / max(a.norm * b.norm) AS similarity,
           count(*) AS shared_concepts
    FROM vectors a JOIN vectors b USING (concept_id) WHERE a.unit_id <> b.unit_id GROUP BY ALL
)
QUALIFY peer_rank <= 10
