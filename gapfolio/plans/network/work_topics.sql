-- uses: topic_rows
SELECT DISTINCT work_id, concept_id FROM topic_rows WHERE work_id IS NOT NULL
