-- uses: topic_rows, cells
WITH active AS (
    SELECT DISTINCT unit_id, concept_id, author_id, period AS active_in,
           min(period) OVER (PARTITION BY unit_id, concept_id, author_id) AS joined_in
    FROM topic_rows
)
SELECT unit_id, concept_id, period, authors_touching AS authors, count(DISTINCT author_id) AS headcount,
       count(DISTINCT author_id) FILTER (joined_in = period) AS newcomers, headcount >= 4 AS has_critical_mass
FROM cells JOIN active USING (unit_id, concept_id) WHERE active_in BETWEEN period - 3 AND period
GROUP BY unit_id, concept_id, period, authors_touching
