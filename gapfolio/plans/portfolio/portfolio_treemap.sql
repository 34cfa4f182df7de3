-- uses: unit_concept_latest
SELECT concept_label AS node, 1 AS level, unit_id, sum(works_latest)::BIGINT AS size
FROM unit_concept_latest GROUP BY ALL
