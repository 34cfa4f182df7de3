SELECT * FROM work_facts WHERE concept_level IN (2, 3)
