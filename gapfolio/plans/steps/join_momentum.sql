-- uses: lq_growth, concept_momentum
SELECT concept_id, g.* EXCLUDE (concept_id), global_growth
FROM lq_growth g LEFT JOIN concept_momentum USING (concept_id)
