-- uses: cells, baseline_totals
SELECT concept_id, period, unit_id, works, authors_touching, global_works
FROM cells LEFT JOIN baseline_totals USING (concept_id, period)
