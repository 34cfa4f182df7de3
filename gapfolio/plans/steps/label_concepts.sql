-- uses: cells, concept_labels
SELECT concept_id, unit_id, period, works, authors_touching, concept_label
FROM cells JOIN concept_labels USING (concept_id)
