-- uses: unit_concept_panel
SELECT unit_id, concept_id, period AS latest_period, active_author_hits AS active_hits,
       active_hits >= 4 AS has_critical_mass
FROM unit_concept_panel QUALIFY period = max(period) OVER (PARTITION BY unit_id, concept_id)
