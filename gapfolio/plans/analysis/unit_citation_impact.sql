-- uses: current_records, work_dates
WITH fielded AS (
    SELECT id, authorships, year AS period, greatest(cited_by_count, 0) AS cited,
           list_min([c.id FOR c IN concepts IF c.level = 0 AND c.id <> '']) AS field
    FROM current_records JOIN work_dates USING (record_id)
), rated AS (
    SELECT id, period, cited, cited / nullif(avg(cited) OVER peers, 0) AS relative_to_field,
           10 * count(*) OVER (peers ORDER BY cited DESC) <= count(*) OVER peers AS is_top
    FROM fielded WHERE field IS NOT NULL AND period IS NOT NULL WINDOW peers AS (PARTITION BY field, period)
), units AS (
    SELECT DISTINCT id, coalesce(nullif(institution.ror, ''), nullif(institution.id, '')) AS unit_id
    FROM (SELECT id, unnest(entry.institutions) AS institution
          FROM (SELECT id, unnest(authorships) AS entry FROM fielded))
)
SELECT unit_id, period, count(*) AS works, sum(cited)::BIGINT AS citations,
       avg(relative_to_field) AS relative_citations,
       count(*) FILTER (is_top) AS top_works
FROM rated JOIN units USING (id) WHERE unit_id IS NOT NULL GROUP BY ALL
