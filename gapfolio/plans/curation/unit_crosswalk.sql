SELECT unit_id_auto, institution_ror, max(name) OVER unit AS unit_name, authorships,
       authorships / sum(authorships) OVER unit AS share,
       row_number() OVER (unit ORDER BY authorships DESC, institution_ror NULLS LAST) = 1 AS is_main
FROM (
    SELECT unit_id_auto, institution_ror, max(unit_name_auto) AS name,
           count(DISTINCT (work_id, author_id)) AS authorships
    FROM work_facts WHERE work_id IS NOT NULL GROUP BY ALL
)
WINDOW unit AS (PARTITION BY unit_id_auto)
