-- uses: resolve_units, roster_ids, work_dates, work_concepts
SELECT record_id, in_scope, work_dates.work_id, published_date, year, author_id, raw_affiliation,
       unit_id_auto, unit_name_auto, institution_ror, concept_id, concept_level, concept_name
FROM resolve_units JOIN roster_ids USING (author_id) JOIN work_dates USING (record_id)
JOIN work_concepts USING (record_id)
