-- uses: roster_ids
WITH facts AS (
    SELECT author_id, work_id, author_id IN (SELECT author_id FROM roster_ids) AS stays FROM work_facts
), authors AS (
    SELECT author_id, bool_or(stays) AS stays, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
           count(DISTINCT work_id) FILTER (
               work_id NOT IN (SELECT work_id FROM facts WHERE stays AND work_id IS NOT NULL)
           ) AS works_lost
    FROM facts GROUP BY author_id
)
SELECT author_id, CASE WHEN stays THEN 'keep' ELSE 'remove' END AS action, rows_before, rows_after, works_lost
FROM authors
UNION ALL
SELECT DISTINCT author_id, 'fetch', 0, 0, 0 FROM roster_ids ANTI JOIN authors USING (author_id)
