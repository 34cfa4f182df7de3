-- uses: cells
WITH years AS (
    SELECT unit_id, concept_id, unnest(range(2018, 2026)) AS period
    FROM (SELECT DISTINCT unit_id, concept_id FROM cells WHERE works > 0 AND period BETWEEN 2018 AND 2025)
), filled AS (
    SELECT unit_id, concept_id, period, coalesce(works, 0) AS n
    FROM years LEFT JOIN cells USING (unit_id, concept_id, period)
)
SELECT unit_id, concept_id, arg_min(n, period) AS works_first, arg_max(n, period) AS works_last,
       count(*) FILTER (n > 0)::INT AS active_years, pow(works_last / nullif(works_first, 0), 1 / 7) - 1 AS growth_rate,
       round(regr_slope(n, period - 2018), 13) + 0 AS slope,
       CASE WHEN min(n) < max(n) THEN round(pow(corr(n, period - 2018), 2), 13) END AS r_squared
FROM filled GROUP BY unit_id, concept_id
