-- uses: current_records, taxonomy_keyword_tags
WITH concept_works AS (
    SELECT DISTINCT id AS work_id, entry.id AS concept_id
    FROM (SELECT id, unnest(concepts) AS entry FROM current_records)
    WHERE entry.level IN (2, 3) AND entry.id <> ''
), concepts AS (
    SELECT concept_id, count(*) AS works FROM concept_works GROUP BY ALL
), best AS (
    SELECT concept_id, node_id, shared_works, shared_works / (works + node_works - shared_works) AS overlap
    FROM (SELECT concept_id, node_id, count(*) AS shared_works
          FROM concept_works JOIN taxonomy_keyword_tags USING (work_id) GROUP BY ALL)
    JOIN concepts USING (concept_id)
    JOIN (SELECT node_id, count(*) AS node_works FROM taxonomy_keyword_tags GROUP BY ALL) USING (node_id)
    QUALIFY row_number() OVER (PARTITION BY concept_id ORDER BY overlap DESC, node_id) = 1
)
SELECT concept_id, works, node_id, coalesce(shared_works, 0) AS shared_works, overlap,
       EXISTS (FROM taxonomy_nodes WHERE id = concept_id) AS is_curated
FROM concepts LEFT JOIN best USING (concept_id)
