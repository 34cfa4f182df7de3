-- uses: roster_authorships, alias_matches, dedupe_overrides
SELECT record_id, a.author_id,
       CASE WHEN o.author_id IS NOT NULL THEN 'override' WHEN r.line_no IS NOT NULL THEN 'alias'
            WHEN candidate_id IS NOT NULL THEN 'institution' ELSE 'author' END AS resolved_by,
       coalesce(CASE resolved_by WHEN 'override' THEN o.unit_id WHEN 'alias' THEN coalesce(r.unit_id, candidate_id)
                                 WHEN 'institution' THEN candidate_id END, 'author:' || a.author_id) AS unit_id_auto,
       coalesce(CASE resolved_by WHEN 'override' THEN o.unit_name
             WHEN 'alias' THEN coalesce(r.unit_name, candidate_name)
                                 WHEN 'institution' THEN candidate_name END,
                                 'Author ' || a.author_id) AS unit_name_auto,
       CASE WHEN resolved_by <> 'override' THEN candidate_id END AS institution_ror,
       raw_affiliation_string AS raw_affiliation
FROM roster_authorships a
LEFT JOIN dedupe_overrides o ON o.author_id = a.author_id
LEFT JOIN alias_matches r ON r.search_text = a.search_text AND r.is_best
