-- uses: cells, unit_totals
SELECT unit_id, concept_id, period, works, authors_touching, works_all
FROM cells JOIN unit_totals USING (unit_id, period)
