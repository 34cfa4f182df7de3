-- uses: topic_rows
SELECT unit_id, concept_id, min(joined_at) OVER pair AS first_seen_at, joined_at AS reached_at,
       author_id AS fourth_author_id, count(*) OVER pair AS authors
FROM (SELECT unit_id, concept_id, author_id, min(harvested_at) AS joined_at
      FROM topic_rows WHERE unit_id IS NOT NULL GROUP BY ALL)
WINDOW pair AS (PARTITION BY unit_id, concept_id)
QUALIFY row_number() OVER (pair ORDER BY joined_at, author_id) = 4
