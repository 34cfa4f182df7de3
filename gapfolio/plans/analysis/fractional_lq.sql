-- uses: placed_works
WITH weighed AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY work_id) AS weight
    FROM (SELECT DISTINCT work_id, author_id, unit_id, concept_id, period FROM placed_works WHERE period IS NOT NULL)
)
SELECT *, (credit / sum(credit) OVER (PARTITION BY unit_id, period))
        / (sum(credit) OVER (PARTITION BY concept_id, period) / sum(credit) OVER (PARTITION BY period)) AS lq
FROM (SELECT unit_id, concept_id, period, sum(weight) AS credit FROM weighed GROUP BY ALL)
