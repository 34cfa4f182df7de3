-- uses: work_dates, work_concepts, current_records
WITH authors AS (
    SELECT record_id, count(*) AS listed, count(DISTINCT entry.author.id) AS people,
           bool_or(coalesce(len([i FOR i IN entry.institutions IF i.ror <> '' OR i.id <> '']), 0) = 0) AS unplaced
    FROM (SELECT record_id, unnest(authorships) AS entry FROM work_docs)
    WHERE entry.author.id <> '' GROUP BY record_id
)
SELECT * FROM (
    SELECT record_id, unnest([
        CASE WHEN coalesce(id, '') = '' THEN 'no_id' END,
        CASE WHEN listed IS NULL THEN 'no_authors' END,
        CASE WHEN people < listed THEN 'repeated_author' END,
        CASE WHEN unplaced THEN 'no_institution' END,
        CASE WHEN record_id NOT IN (SELECT record_id FROM work_concepts) THEN 'no_concepts' END,
        CASE WHEN year IS NULL THEN 'no_year' END,
        CASE WHEN year <> publication_year THEN 'year_mismatch' END,
        CASE WHEN id <> '' AND record_id NOT IN (SELECT record_id FROM current_records) THEN 'superseded' END
    ]) AS problem, work_id
    FROM work_docs JOIN work_dates USING (record_id) LEFT JOIN authors USING (record_id)
)
WHERE problem IS NOT NULL
