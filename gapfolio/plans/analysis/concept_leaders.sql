-- uses: cells
WITH ranked AS (
    SELECT concept_id, period, unit_id,
           rank() OVER (PARTITION BY concept_id, period ORDER BY works DESC)::INT AS unit_rank,
           works, works / sum(works) OVER (PARTITION BY concept_id, period) AS share
    FROM cells WHERE works > 0
)
SELECT * FROM ranked
LEFT JOIN (SELECT concept_id, period + 1 AS period, unit_id, unit_rank AS previous_rank FROM ranked)
     USING (concept_id, period, unit_id)
WHERE unit_rank <= 10
