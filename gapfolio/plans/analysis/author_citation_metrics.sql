-- uses: roster_ids, roster_authorships, current_records
WITH cited AS (
    SELECT author_id, greatest(cited_by_count, 0) AS citations,
           row_number() OVER (PARTITION BY author_id ORDER BY citations DESC) AS nth
    FROM roster_authorships JOIN current_records USING (record_id)
)
SELECT author_id, count(nth) AS works_count, coalesce(sum(citations), 0)::BIGINT AS total_citations,
       count(*) FILTER (citations >= nth) AS h_index, count(*) FILTER (citations >= 10) AS i10_index
FROM (SELECT DISTINCT author_id FROM roster_ids) LEFT JOIN cited USING (author_id) GROUP BY author_id
