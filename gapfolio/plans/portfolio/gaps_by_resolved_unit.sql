-- uses: topic_rows, baseline_totals, concept_momentum
WITH resolved AS (
    SELECT unit_id_auto AS unit_id, concept_id, period, count(DISTINCT work_id) AS works
    FROM topic_rows WHERE period IS NOT NULL GROUP BY unit_id_auto, concept_id, period
), shares AS (
    SELECT concept_id, period, global_works / nullif(sum(global_works) OVER (PARTITION BY period), 0) AS share_global
    FROM baseline_totals SEMI JOIN resolved USING (concept_id, period)
), latest AS (
    SELECT *, works / nullif(sum(works) OVER (PARTITION BY unit_id, period), 0) / nullif(share_global, 0) AS lq
    FROM resolved LEFT JOIN shares USING (concept_id, period)
    QUALIFY period = max(period) OVER (PARTITION BY unit_id, concept_id)
)
SELECT unit_id, concept_id, period AS latest_period, works AS works_latest, lq, global_growth,
       coalesce(global_growth, 0) * (1 - least(1, coalesce(lq, 0))) + 0 AS gap_score
FROM latest LEFT JOIN concept_momentum USING (concept_id)
