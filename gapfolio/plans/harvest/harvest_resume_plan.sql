-- uses: roster_ids, accepted_pages
WITH missing AS (
    (SELECT author_id, '*' AS page_cursor FROM roster_ids
     UNION SELECT author_id, nullif(body ->> '$.meta.next_cursor', '') FROM accepted_pages)
    EXCEPT SELECT author_id, page_cursor FROM accepted_pages
), authors AS (
    SELECT author_id,
           (SELECT min(page_cursor) FROM missing m WHERE m.author_id = r.author_id) AS resume_cursor,
           (SELECT count(*) FROM result_pages p WHERE p.author_id = r.author_id) AS requests,
           (SELECT count(*) FROM accepted_pages p WHERE p.author_id = r.author_id) AS accepted
    FROM (SELECT DISTINCT author_id FROM roster_ids) r
)
SELECT author_id,
       CASE WHEN requests = 0 THEN 'unstarted' WHEN resume_cursor IS NULL THEN 'complete'
            WHEN EXISTS (FROM result_pages p
                  WHERE p.author_id = a.author_id AND page_cursor = resume_cursor) THEN 'failed'
            ELSE 'interrupted' END AS state,
       resume_cursor, requests, accepted AS accepted_pages
FROM authors a
