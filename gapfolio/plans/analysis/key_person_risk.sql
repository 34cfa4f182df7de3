-- uses: white_space, placed_works, roster_ids
WITH recent AS (
    SELECT * FROM placed_works WHERE period BETWEEN 2022 AND 2025
), leaving AS (
    SELECT ids.author_id FROM roster_ids ids JOIN roster USING (line_no)
    QUALIFY line_no = max(line_no) OVER (PARTITION BY ids.author_id)
        AND lower(trim(appointment, (FROM white_space))) IN ('retired', 'visiting')
), tops AS (
    SELECT unit_id, concept_id, author_id AS top_author_id, count(DISTINCT work_id) AS top_works
    FROM recent GROUP BY unit_id, concept_id, author_id
    QUALIFY row_number() OVER (PARTITION BY unit_id, concept_id ORDER BY top_works DESC, author_id) = 1
)
SELECT unit_id, concept_id, count(DISTINCT author_id) AS authors, count(DISTINCT work_id) AS works,
       top_author_id, top_works / works AS top_share,
       count(DISTINCT author_id) FILTER (leaving.author_id IS NULL) AS staying, staying < 4 AS at_risk
FROM recent JOIN tops USING (unit_id, concept_id) LEFT JOIN leaving USING (author_id)
GROUP BY unit_id, concept_id, top_author_id, top_works HAVING authors >= 4
