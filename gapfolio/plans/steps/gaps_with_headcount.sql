-- uses: gaps_portfolio, critical_mass_matrix
SELECT g.*, headcount FROM gaps_portfolio g LEFT JOIN critical_mass_matrix USING (unit_id, concept_id)
