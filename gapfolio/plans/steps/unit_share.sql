-- uses: unit_concept_panel
SELECT unit_id, concept_id, period, works, works_all, share_unit FROM unit_concept_panel
