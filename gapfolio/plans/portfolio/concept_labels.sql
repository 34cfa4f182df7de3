-- uses: concepts_dim
SELECT concept_id, harvested_label, coalesce(curated, harvested_label, concept_id) AS concept_label,
       CASE WHEN curated IS NOT NULL THEN 'taxonomy'
            WHEN harvested_label IS NOT NULL THEN 'harvest' ELSE 'id' END AS label_source
FROM concepts_dim
LEFT JOIN (SELECT id, max(nullif(label, '')) AS curated FROM taxonomy_nodes GROUP BY id) ON id = concept_id
