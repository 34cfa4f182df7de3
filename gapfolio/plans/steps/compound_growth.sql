-- uses: unit_totals
SELECT unit_id, series[1].period AS latest_period, series[1].works_all AS works_latest,
       series[8].period AS prior_period, series[8].works_all AS works_prior,
       pow(works_latest / nullif(works_prior, 0), 1 / 8) - 1 AS growth_rate
FROM (SELECT unit_id, list(unit_totals ORDER BY period DESC) AS series FROM unit_totals GROUP BY unit_id)
