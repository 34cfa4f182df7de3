-- uses: latest_per_key, nth_latest_per_key
SELECT unit_id, concept_id, l.period AS latest_period, l.works AS works_latest, p.period AS prior_period,
       p.works AS works_prior
FROM latest_per_key l LEFT JOIN nth_latest_per_key p USING (unit_id, concept_id)
