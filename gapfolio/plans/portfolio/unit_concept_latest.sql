-- uses: unit_scorecard, concept_labels
SELECT unit_id, concept_id, concept_label, latest_period, lq, works_latest, has_critical_mass
FROM unit_scorecard JOIN concept_labels USING (concept_id)
