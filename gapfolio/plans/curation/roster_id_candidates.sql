-- uses: white_space, roster_ids, all_authorships
WITH wanted AS (
    SELECT line_no, list_sort(list_distinct(regexp_extract_all(lower(name), '\pL+'))) AS name_key
    FROM roster ANTI JOIN roster_ids USING (line_no)
), named AS (
    SELECT author_id AS candidate_id, work_id,
           list_sort(list_distinct(regexp_extract_all(lower(display_name), '\pL+'))) AS name_key
    FROM all_authorships WHERE author_id <> ''
)
SELECT line_no, candidate_id, count(DISTINCT work_id) AS works,
       EXISTS (FROM roster WHERE trim(author_id, (FROM white_space)) = candidate_id) AS already_listed
FROM wanted JOIN named USING (name_key) WHERE len(name_key) > 0 GROUP BY line_no, candidate_id
