-- uses: coauthor_links
WITH RECURSIVE reached(author_id, hops, contact_id) USING KEY (author_id) AS (
    SELECT DISTINCT author_id, 0, author_id FROM work_facts WHERE institution_ror = 'https://orgs.example/05a17c3e9'
    UNION ALL
    SELECT coauthor_id, min(hops) + 1, min(contact_id) FROM reached JOIN coauthor_links USING (author_id)
    WHERE coauthor_id NOT IN (SELECT author_id FROM recurring.reached) GROUP BY coauthor_id
)
SELECT * FROM (SELECT DISTINCT author_id FROM work_facts) LEFT JOIN reached USING (author_id)
