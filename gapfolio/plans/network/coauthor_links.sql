WITH memberships AS (SELECT DISTINCT work_id, author_id FROM work_facts)
SELECT DISTINCT a.author_id, b.author_id AS coauthor_id
FROM memberships a JOIN memberships b USING (work_id) WHERE a.author_id <> b.author_id
