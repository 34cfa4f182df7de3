-- uses: white_space, current_records
WITH keywords AS (
    SELECT id AS node_id, unnest(include_keywords) AS keyword, false AS excludes FROM taxonomy_nodes
    UNION SELECT id, unnest(exclude_keywords), true FROM taxonomy_nodes
), phrases AS (
    SELECT *, array_to_string(regexp_extract_all(lower(keyword), '[\p{L}\p{Nd}]+'), ' ') AS phrase,
           CASE WHEN ends_with(trim(keyword, (FROM white_space)), '*') THEN '' ELSE ' ' END AS ending
    FROM keywords WHERE node_id IS NOT NULL AND phrase <> ''
), titles AS (
    SELECT id AS work_id,
           ' ' || array_to_string(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+'), ' ') || ' ' AS spaced
    FROM current_records
)
SELECT work_id, node_id, count(*)::INT AS keyword_hits
FROM titles JOIN phrases ON contains(spaced, ' ' || phrase || ending)
GROUP BY ALL HAVING NOT bool_or(excludes)
