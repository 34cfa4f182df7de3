-- uses: unit_concept_panel, baseline_totals
WITH growth AS (
    SELECT c.concept_id, c.period, list(global_works ORDER BY b.period DESC) AS series
    FROM (SELECT DISTINCT concept_id, period FROM unit_concept_panel) c
    JOIN baseline_totals b ON b.concept_id = c.concept_id AND b.period <= c.period
    GROUP BY c.concept_id, c.period
)
SELECT unit_id, concept_id, period, works, share_unit / nullif(share_global, 0) AS lq,
       pow(series[1] / nullif(series[8], 0), 1 / 8) - 1 AS growth_then,
       coalesce(growth_then, 0) * (1 - least(1, coalesce(lq, 0))) + 0 AS gap_score,
       (SELECT coalesce(sum(works), 0)::BIGINT FROM unit_concept_panel later
        WHERE later.unit_id = p.unit_id AND later.concept_id = p.concept_id
          AND later.period - p.period BETWEEN 1 AND 3) AS works_next3
FROM unit_concept_panel p LEFT JOIN growth USING (concept_id, period)
