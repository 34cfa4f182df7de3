WITH peers AS (
    SELECT line_no, list_distinct(regexp_extract_all(lower(peer_name), '[\p{L}\p{Nd}]+')) AS peer_words FROM peer_units
), institutions AS (
    SELECT *, list_distinct(regexp_extract_all(lower(unit_name_auto), '[\p{L}\p{Nd}]+')) AS own_words
    FROM (SELECT DISTINCT institution_ror, unit_name_auto FROM work_facts WHERE unit_id_auto = institution_ror)
), best AS (
    SELECT line_no, institution_ror AS unit_id, unit_name_auto AS matched_name,
           len(list_intersect(peer_words, own_words)) / len(list_distinct(peer_words || own_words)) AS similarity
    FROM peers JOIN institutions ON list_has_any(peer_words, own_words)
    WHERE similarity >= 0.5
    QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY similarity DESC, unit_id, matched_name) = 1
)
SELECT line_no, unit_id, matched_name, similarity FROM peers LEFT JOIN best USING (line_no)
