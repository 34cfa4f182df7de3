-- uses: unit_concept_panel
SELECT unit_id, concept_id, period, share_unit, share_global, share_unit / nullif(share_global, 0) AS lq
FROM unit_concept_panel
