-- uses: fetched_documents, harvest_resume_plan
WITH fetched AS (
    SELECT DISTINCT author_id, id FROM fetched_documents WHERE id <> ''
), listed AS (
    SELECT DISTINCT entry.author.id AS author_id, id
    FROM (SELECT id, unnest(authorships) AS entry FROM fetched_documents WHERE id <> '')
), credited AS (
    SELECT author_id, id FROM fetched JOIN harvest_resume_plan USING (author_id) WHERE state = 'complete'
), unlisted AS (FROM credited EXCEPT FROM listed), missed AS (FROM listed EXCEPT FROM credited)
SELECT author_id, state,
       (SELECT count(*) FROM fetched WHERE author_id = plan.author_id) AS fetched_works,
       (SELECT count(*) FROM listed WHERE author_id = plan.author_id) AS listed_works,
       (SELECT count(*) FROM unlisted WHERE author_id = plan.author_id) AS foreign_works,
       (SELECT count(*) FROM missed WHERE author_id = plan.author_id) AS missed_works,
       (SELECT count(*) FROM missed ANTI JOIN credited USING (id) WHERE author_id = plan.author_id) AS lost_works
FROM harvest_resume_plan plan
