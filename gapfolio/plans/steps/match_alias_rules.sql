-- uses: roster_authorships, alias_matches
SELECT record_id, author_id, line_no, unit_id, unit_name
FROM roster_authorships a LEFT JOIN alias_matches r ON r.search_text = a.search_text AND r.is_best
