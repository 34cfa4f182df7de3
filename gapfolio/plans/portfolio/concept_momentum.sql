-- uses: baseline_totals
SELECT concept_id, series[1].period AS latest_period, series[1].global_works AS works_latest,
       series[8].period AS prior_period, series[8].global_works AS works_prior,
       pow(works_latest / nullif(works_prior, 0), 1 / 8) - 1 AS global_growth
FROM (SELECT concept_id, list(baseline_totals ORDER BY period DESC NULLS LAST) AS series
      FROM baseline_totals GROUP BY concept_id)
