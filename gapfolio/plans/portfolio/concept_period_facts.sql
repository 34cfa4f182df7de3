-- uses: topic_rows
SELECT unit_id, concept_id, period, count(DISTINCT work_id) AS works,
       count(DISTINCT work_id) FILTER (published_day >= DATE '2024-01-01') AS works_lastyear,
       count(DISTINCT author_id) AS authors_touching
FROM topic_rows GROUP BY ALL
