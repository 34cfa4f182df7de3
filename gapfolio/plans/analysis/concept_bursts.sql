-- uses: topic_rows
WITH used AS (
    SELECT DISTINCT concept_id, period, work_id FROM topic_rows WHERE work_id IS NOT NULL AND period IS NOT NULL
), own AS (
    SELECT concept_id, period, count(*) AS works FROM used GROUP BY ALL
), years AS (
    SELECT period, count(DISTINCT work_id) AS total FROM used GROUP BY period
), compared AS (
    SELECT *, min(period) OVER (PARTITION BY concept_id) AS first_year,
           (SELECT coalesce(sum(works), 0)::BIGINT FROM own e
            WHERE e.concept_id = own.concept_id AND own.period - e.period BETWEEN 1 AND 3) AS works_before,
           (SELECT sum(total) FROM years e WHERE own.period - e.period BETWEEN 1 AND 3) AS total_before
    FROM own JOIN years USING (period)
)
SELECT concept_id, period, works, works_before, total * (works_before + 1) / total_before AS expected,
       works / expected AS burst_ratio, first_year
FROM compared WHERE works >= 5 AND works * total_before >= 2 * total * (works_before + 1)
