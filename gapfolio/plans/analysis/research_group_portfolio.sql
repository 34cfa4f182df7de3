-- uses: white_space, topic_rows, roster_ids
WITH members AS (
    SELECT author_id, lower(trim(written, (FROM white_space))) AS research_group
    FROM (SELECT ids.author_id, unnest([rg1, rg2, rg3, rg4]) AS written FROM roster_ids ids JOIN roster USING (line_no))
)
SELECT *, (works / sum(works) OVER (PARTITION BY research_group))
        / (sum(works) OVER (PARTITION BY concept_id) / sum(works) OVER ()) AS lq, authors >= 4 AS has_critical_mass
FROM (
    SELECT research_group, concept_id, count(DISTINCT work_id) AS works, count(DISTINCT author_id) AS authors
    FROM topic_rows JOIN members USING (author_id)
    WHERE research_group <> '' AND work_id IS NOT NULL AND period BETWEEN 2022 AND 2025 GROUP BY ALL
)
