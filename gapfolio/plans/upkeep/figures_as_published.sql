-- uses: fact_history, baseline_totals, concept_momentum
WITH held AS (
    SELECT DISTINCT is_now, institution_ror AS unit_id, concept_id, year AS period, work_id
    FROM fact_history, (VALUES (false, TIMESTAMP '2025-06-30'), (true, TIMESTAMP '9999-12-31')) states(is_now, instant)
    WHERE concept_level IN (2, 3) AND institution_ror IS NOT NULL AND year IS NOT NULL
      AND epoch_us(valid_from) <= epoch_us(instant) AND coalesce(epoch_us(valid_to) > epoch_us(instant), true)
), figures AS (
    SELECT *, len(work_ids) AS n, sum(len(work_ids)) OVER (PARTITION BY is_now, unit_id, period) - n AS rest,
           nullif(global_works / nullif(sum(global_works) OVER (PARTITION BY is_now, period), 0), 0) AS expected,
           period = max(period) OVER (PARTITION BY is_now, unit_id, concept_id) AS is_latest
    FROM (SELECT * EXCLUDE (work_id), list(work_id) AS work_ids FROM held GROUP BY ALL)
    LEFT JOIN baseline_totals USING (concept_id, period)
), stepped AS (
    SELECT unit_id, concept_id, t.period AS period_then, l.period AS period_now, t.n AS works_then,
           len(list_intersect(t.work_ids, coalesce(r.work_ids, []))) AS stayed, coalesce(r.n, 0) AS works_now,
           [coalesce(global_growth, 0) * (1 - least(1, coalesce(lq, 0))) FOR lq IN [
               t.n / (t.n + t.rest) / t.expected, r.n / (r.n + t.rest) / t.expected, r.n / (r.n + r.rest) / t.expected,
               r.n / (r.n + r.rest) / r.expected, l.n / (l.n + l.rest) / l.expected
           ]] AS gaps,
           CASE WHEN t.n > 0 AND l.n > 0 THEN 1 END AS in_both
    FROM (FROM figures WHERE is_latest AND NOT is_now) t
    LEFT JOIN (FROM figures WHERE is_now) r USING (unit_id, concept_id, period)
    FULL JOIN (FROM figures WHERE is_latest AND is_now) l USING (unit_id, concept_id)
    LEFT JOIN (SELECT concept_id, global_growth FROM concept_momentum) USING (concept_id)
)
SELECT unit_id, concept_id, period_then, period_now, works_then,
       CASE WHEN works_then > 0 THEN works_now - stayed END AS works_added, works_then - stayed AS works_dropped,
       CASE WHEN period_then IS NOT NULL THEN gaps[1] END AS gap_then,
       CASE WHEN period_now IS NOT NULL THEN gaps[5] END AS gap_now,
       in_both * (gaps[2] - gaps[1]) AS by_own_works, in_both * (gaps[3] - gaps[2]) AS by_other_works,
       in_both * (gaps[4] - gaps[3]) AS by_baseline_share, in_both * (gaps[5] - gaps[4]) AS by_latest_year
FROM stepped
