-- uses: coauthor_links
WITH RECURSIVE labelled(author_id, component_id) USING KEY (author_id) AS (
    SELECT DISTINCT author_id, author_id FROM work_facts
    UNION ALL
    SELECT coauthor_id, min(changed.component_id)
    FROM labelled changed JOIN coauthor_links USING (author_id)
    JOIN recurring.labelled known ON known.author_id = coauthor_id
    WHERE changed.component_id < known.component_id GROUP BY coauthor_id
)
SELECT author_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size,
       (SELECT count(*) FROM coauthor_links l WHERE l.author_id = labelled.author_id) AS coauthors
FROM labelled
