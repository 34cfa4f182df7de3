-- uses: topic_rows
SELECT concept_id, author_id,
       row_number() OVER (PARTITION BY concept_id ORDER BY works DESC, last_year DESC, author_id)::INT AS expert_rank,
       works, last_year, unit_id
FROM (
    SELECT concept_id, author_id, count(DISTINCT work_id) AS works, max(period) AS last_year,
           first(unit_id_auto ORDER BY period DESC, unit_id_auto) AS unit_id
    FROM topic_rows WHERE work_id IS NOT NULL AND period BETWEEN 2022 AND 2025 GROUP BY concept_id, author_id
)
QUALIFY expert_rank <= 10
