-- uses: white_space
WITH entries AS (
    SELECT record_id, id AS work_id, unnest(authorships) AS entry, generate_subscripts(authorships, 1) AS place
    FROM work_docs
), candidates AS (
    SELECT record_id, place, coalesce(nullif(institution.ror, ''), nullif(institution.id, '')) AS candidate_id,
           coalesce(nullif(institution.display_name, ''), candidate_id) AS candidate_name
    FROM (
        SELECT record_id, place, unnest(entry.institutions) AS institution,
               generate_subscripts(entry.institutions, 1) AS n
        FROM entries
    )
    WHERE institution IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY record_id, place ORDER BY coalesce(length(institution.display_name), 0) DESC, n
    ) = 1
)
SELECT record_id, work_id, place, entry.author.id AS author_id, entry.author.display_name AS display_name,
       entry.raw_affiliation_string AS raw_affiliation_string, candidate_id, candidate_name,
       trim(concat(entry.raw_affiliation_string, ' ', candidate_name), (FROM white_space)) AS search_text
FROM entries LEFT JOIN candidates USING (record_id, place)
WHERE entry IS NOT NULL
