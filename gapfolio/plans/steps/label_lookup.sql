-- uses: unit_concept_latest
SELECT DISTINCT concept_id, concept_label FROM unit_concept_latest
