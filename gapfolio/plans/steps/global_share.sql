-- uses: unit_concept_panel
SELECT DISTINCT concept_id, period, global_works, share_global FROM unit_concept_panel
