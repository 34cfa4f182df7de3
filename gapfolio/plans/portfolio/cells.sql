-- uses: concept_period_facts
SELECT * EXCLUDE (works_lastyear) FROM concept_period_facts WHERE unit_id IS NOT NULL AND period IS NOT NULL
