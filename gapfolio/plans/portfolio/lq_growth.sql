-- uses: pair_latest_prior, location_quotient
SELECT unit_id, concept_id, latest_period, lq, works_latest,
       pow(works_latest / nullif(works_prior, 0), 1 / 8) - 1 AS growth_rate
FROM pair_latest_prior JOIN location_quotient USING (unit_id, concept_id) WHERE period = latest_period
