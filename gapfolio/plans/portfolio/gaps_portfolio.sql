-- uses: unit_concept_latest, concept_momentum
SELECT unit_id, concept_id, concept_label, lq, latest.works_latest, global_growth,
       coalesce(global_growth, 0) * (1 - least(1, coalesce(lq, 0))) + 0 AS gap_score
FROM unit_concept_latest latest LEFT JOIN concept_momentum USING (concept_id)
