-- uses: placed_works, baseline_totals
WITH counts AS (
    SELECT unit_id, concept_id, period, count(DISTINCT work_id) AS n FROM placed_works GROUP BY ALL
), rated AS (
    SELECT now.concept_id, now.period, now.global_works AS current, earlier.global_works AS previous
    FROM baseline_totals now
    JOIN baseline_totals earlier ON earlier.concept_id = now.concept_id AND earlier.period::BIGINT + 1 = now.period
    WHERE previous > 0 AND current IS NOT NULL
), years AS (
    SELECT period, sum(current) / sum(previous) AS general_factor FROM rated GROUP BY ALL
), expected AS (
    SELECT unit_id, years.period, general_factor, sum(n)::BIGINT AS works_previous,
           sum(n * coalesce(current / previous, general_factor)) AS works_expected
    FROM counts JOIN years ON years.period = counts.period::BIGINT + 1
    LEFT JOIN rated ON rated.concept_id = counts.concept_id AND rated.period = years.period
    GROUP BY ALL
)
SELECT unit_id, period, works_previous, coalesce(total, 0) AS works, works_expected, general_factor,
       works_expected / nullif(works_previous * general_factor, 0) AS mix_factor,
       works / nullif(works_expected, 0) AS own_factor
FROM expected
LEFT JOIN (SELECT unit_id, period, sum(n)::BIGINT AS total FROM counts GROUP BY ALL) USING (unit_id, period)
