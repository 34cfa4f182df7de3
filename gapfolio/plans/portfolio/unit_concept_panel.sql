-- uses: cells, baseline_totals
SELECT unit_id, concept_id, period, works, sum(works) OVER (PARTITION BY unit_id, period)::BIGINT AS works_all,
       global_works,
       works / nullif(works_all, 0) AS share_unit,
       global_works / nullif(sum(global_works) OVER (PARTITION BY period), 0) AS share_global,
       sum(authors_touching) OVER (PARTITION BY unit_id,
             concept_id ORDER BY period ROWS 3 PRECEDING)::BIGINT AS active_author_hits
FROM cells LEFT JOIN baseline_totals USING (concept_id, period)
