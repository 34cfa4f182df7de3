-- uses: lq_growth, critical_mass
SELECT g.*, active_hits, has_critical_mass FROM lq_growth g LEFT JOIN critical_mass USING (unit_id, concept_id)
