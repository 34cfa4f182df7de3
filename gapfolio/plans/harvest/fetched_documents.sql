-- uses: accepted_pages
WITH parsed AS (
    SELECT page_id, author_id, json_transform(body -> 'results', '[{
        "id": "TEXT", "title": "TEXT", "publication_date": "TEXT", "from_publication_date": "TEXT",
        "publication_year": "INT", "host_venue": {"published_date": "TEXT"},
        "authorships": [{"author": {"id": "TEXT", "display_name": "TEXT"}, "raw_affiliation_string": "TEXT",
                         "institutions": [{"id": "TEXT", "ror": "TEXT", "display_name": "TEXT"}]}],
        "concepts": [{"id": "TEXT", "level": "INT", "display_name": "TEXT"}]}]') AS results
    FROM accepted_pages
)
SELECT page_id || ':' || place AS record_id, page_id, (place - 1)::INT AS result_index, author_id, doc.*
FROM (SELECT page_id, author_id, unnest(results) AS doc, generate_subscripts(results, 1) AS place FROM parsed)
WHERE doc IS NOT NULL
