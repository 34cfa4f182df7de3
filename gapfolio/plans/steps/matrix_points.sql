-- uses: critical_mass_matrix, concept_labels
SELECT unit_id, concept_id, concept_label, lq, headcount
FROM critical_mass_matrix JOIN concept_labels USING (concept_id)
