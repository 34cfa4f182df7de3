SELECT nullif(id, '') AS id, nullif(label, '') AS label, level,
       coalesce(list_aggregate(parents, 'string_agg', ','), '') AS parents,
       coalesce(list_aggregate(synonyms, 'string_agg', '|'), '') AS synonyms,
       coalesce(list_aggregate(include_keywords, 'string_agg', '|'), '') AS include_keywords,
       coalesce(list_aggregate(exclude_keywords, 'string_agg', '|'), '') AS exclude_keywords
FROM taxonomy_nodes
