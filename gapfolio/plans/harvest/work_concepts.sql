-- uses: humanize_concept_id
SELECT record_id, (place - 1)::INT AS concept_index, id AS work_id, concept_id, concept.level AS concept_level,
       coalesce(nullif(concept.display_name, ''), fallback_name) AS concept_name
FROM (SELECT record_id, id, unnest(concepts) AS concept, generate_subscripts(concepts, 1) AS place FROM work_docs)
JOIN humanize_concept_id ON concept_id = concept.id
WHERE concept.level IS NOT NULL
