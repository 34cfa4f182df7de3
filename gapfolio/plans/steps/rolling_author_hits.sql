-- uses: cells, unit_concept_panel
SELECT unit_id, concept_id, period, authors_touching, active_author_hits
FROM cells JOIN unit_concept_panel USING (unit_id, concept_id, period)
