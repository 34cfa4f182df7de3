SELECT DISTINCT concept.id AS concept_id,
       coalesce(array_to_string([
           upper(run[1]) || lower(run[2:])
           FOR run IN regexp_extract_all(replace(string_split(concept.id, '/')[-1], '_', ' '), '\pL+|\PL+')
       ], ''), '') AS fallback_name
FROM (SELECT unnest(concepts) AS concept FROM work_docs)
WHERE concept.id <> '' AND concept.level IS NOT NULL
