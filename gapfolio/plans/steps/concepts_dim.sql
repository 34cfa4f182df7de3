SELECT concept_id, max(nullif(concept_name, '')) AS harvested_label FROM work_facts GROUP BY concept_id
