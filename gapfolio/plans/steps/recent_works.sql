-- uses: topic_rows
SELECT unit_id, concept_id, count(DISTINCT work_id) FILTER (published_day >= DATE '2024-01-01') AS works_lastyear
FROM topic_rows GROUP BY ALL
